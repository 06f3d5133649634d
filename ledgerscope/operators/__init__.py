"""Reusable DataFrame operators: validity rules, rankings, lookups, graph iterations and sketches."""

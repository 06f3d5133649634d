"""Analyses: lazy DataFrame-in, DataFrame-out functions grouped by subject."""

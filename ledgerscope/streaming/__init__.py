"""Structured Streaming jobs over transaction and block exports."""

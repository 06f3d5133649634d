"""Readers: ledger tables, raw export lines, the scam registry and saved results."""

"""Writers: per-run JSON results, chart-ready CSV reports and the flat scam registry."""

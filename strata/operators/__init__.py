"""Reusable DataFrame operators: latest-per-key merges, deduplication, windows, sessions, layouts."""

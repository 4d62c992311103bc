"""Reusable DataFrame operators: running aggregates, windows, event time, matching, partitioning."""

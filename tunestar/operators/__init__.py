"""Reusable DataFrame operators: table writes and constraints, surrogate keys,
skew-safe ordered scans, ranking, graph ranking and approximate matching."""

"""Reusable DataFrame operators: merges, keys, ranks, history."""

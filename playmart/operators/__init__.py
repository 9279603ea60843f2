"""Reusable DataFrame operators: keys, ranking, ordered sequences, checks."""

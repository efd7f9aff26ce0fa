"""Reusable DataFrame operators: flattening, snapshots, ranking, sequences, merges, checks."""

"""Aggregation, export and storage of expressions of interest (EOIs)."""

"""Visa quota tables: national planning levels and state nomination allocations."""

"""Batch jobs, with one package per domain.

In each package, ``queries`` runs the jobs against a directory of source tables, the other modules contain the
DataFrame transformations, and ``sql`` provides equivalent portable SQL where possible.
"""

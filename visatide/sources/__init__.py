"""Readers for source data and writers for job output."""

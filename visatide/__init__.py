"""Spark jobs that turn collected skilled-migration and employment data into tables and exports."""

__version__ = "0.1.0"

"""Predicates on the HTTP status of a fetch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_successful() -> Column:
    """Check whether the fetch returned HTTP 200; false, not null, if there was no response."""
    return F.col("http_status").eqNullSafe(200)


def is_successful_with_content(content_col: str) -> Column:
    """Check whether the fetch succeeded and ``content_col`` is not null."""
    return is_successful() & F.isnotnull(content_col)

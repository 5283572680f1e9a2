"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, plus any per-key ``aggregates``.

    Uses an aggregation instead of a window, so each task reduces a key to one row before the shuffle.
    """
    value_columns = [
        name for name in rows.columns if name not in (*keys, *order_by, *aggregates)
    ]
    latest_row = F.max(F.struct(*order_by, *value_columns)).alias("_winner")
    grouped = rows.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    output_columns = [
        name if name in keys else f"_winner.{name}"
        for name in rows.columns
        if name not in aggregates
    ]
    return grouped.select(*output_columns, *aggregates)

"""Incrementally update EOI counts as new records, duplicates and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.plans.eoi.records import ARRIVAL_ORDER
from visatide.plans.eoi.store import (
    merge_snapshots,
    to_snapshot_rows,
    open_snapshot_table,
)
from visatide.sources.versioned import VersionedTable
from visatide.streaming.runner import drain, read_landed

_GROUP_COLUMNS = ("as_at_month", "visa_type", "eoi_status")
COUNTED_COLUMNS = ["eoi_id", *ARRIVAL_ORDER, *_GROUP_COLUMNS]


def update_counts(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Update and return the EOI counts by month, visa type and status.

    Each batch is merged into the current snapshots, which are then used to recompute the affected months.
    This removes a corrected EOI from its previous group and drops any group that becomes empty.
    """
    stream = to_snapshot_rows(
        read_landed(spark, landing_dir, "eoi_records"), COUNTED_COLUMNS
    )
    snapshots = open_snapshot_table(spark, store_dir)
    counts = VersionedTable(spark, f"{store_dir}/counts")

    def process_batch(batch: DataFrame, _: int) -> None:
        months = snapshots.partitions_of(batch)
        merge_snapshots(snapshots, batch, months)
        updated_counts = (
            snapshots.read(months)
            .groupBy("month", *_GROUP_COLUMNS)
            .agg(F.count("*").alias("eoi_count"))
        )
        unchanged_counts = counts.read_or_empty(updated_counts).filter(
            ~F.col("month").isin(list(months))
        )
        counts.replace(unchanged_counts.unionByName(updated_counts).hint("rebalance"))

    drain(stream, store_dir, process_batch)
    return counts.read().drop("month")

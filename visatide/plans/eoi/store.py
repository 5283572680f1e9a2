"""Persisted tables derived from EOI records: typed records, current snapshots and monthly counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions.months import (
    is_month,
    month_to_folder,
    folder_to_month,
    parse_month,
)
from visatide.functions.text import empty_to_null, strip_column
from visatide.operators.latest import get_latest_per_key
from visatide.operators.sizing import RANGE_COLUMN, repartition_by_key_range
from visatide.plans.eoi.cube import count_eois
from visatide.plans.eoi.periods import month_list
from visatide.plans.eoi.records import (
    ARRIVAL_ORDER,
    CELL_DIMENSIONS,
    EXPORT_DIMENSIONS,
    filter_valid_months,
    parse_points,
)
from visatide.sources.sinks import gathered, write_report, write_table
from visatide.sources.versioned import VersionedTable
from visatide.workspace import run_concurrently

SNAPSHOT_COLUMNS = ("eoi_id", "as_at_month", "record_id", *CELL_DIMENSIONS, "loaded_at")


def typed_records(records: DataFrame) -> DataFrame:
    """Deduplicate, clean and cast records. Rejected records get a ``reject_reason`` and keep their ``raw`` values."""
    deduplicated_df = records.select(
        "record_id", "eoi_id", *EXPORT_DIMENSIONS, "loaded_at"
    ).distinct()
    cleaned_df = deduplicated_df.select(
        "record_id",
        "eoi_id",
        F.struct(*EXPORT_DIMENSIONS, "loaded_at").alias("raw"),
        *(empty_to_null(strip_column(name)).alias(name) for name in EXPORT_DIMENSIONS),
    ).withColumns({"period": parse_month("as_at_month"), "score": parse_points()})
    reject_reason = F.when(F.isnull("period"), "bad_month").when(
        F.isnotnull("points") & F.isnull("score"), "bad_points"
    )
    return cleaned_df.select(
        "record_id",
        "eoi_id",
        "period",
        "visa_type",
        "occupation",
        "eoi_status",
        F.col("score").alias("points"),
        "nominated_state",
        reject_reason.alias("reject_reason"),
        F.when(reject_reason.isNotNull(), F.col("raw")).alias("raw"),
    )


def open_snapshot_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Open the table of current snapshots, which is partitioned by ``month``."""
    return VersionedTable(spark, f"{store_dir}/snapshots", partition="month")


def to_snapshot_rows(
    records: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Project records with a valid month to the snapshot schema: ``columns`` plus the ``month`` partition column."""
    return filter_valid_months(records).select(
        *columns, month_to_folder("as_at_month").alias("month")
    )


def merge_snapshots(
    table: VersionedTable, rows: DataFrame, months: Mapping[str, int] | None = None
) -> DataFrame:
    """Upsert ``to_snapshot_rows`` output. The latest arrival wins, so loads are idempotent and order-independent.

    Each task gets a bounded range of months and EOIs, so it sorts few rows and writes to few table partitions. Row
    counts per month determine both the partitions to read and the range boundaries; pass them as ``months`` if they
    are already computed.
    """
    keys = ["month", "eoi_id"]
    months = table.partitions_of(rows) if months is None else months
    month_counts = Counter(months)
    if (existing_df := table.read(months)) is not None:
        month_counts.update(table.partitions_of(existing_df))

    def deduplicate(combined_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            repartition_by_key_range(combined_df, *keys, sizes=month_counts),
            [*keys, RANGE_COLUMN],
            ARRIVAL_ORDER,
        ).drop(RANGE_COLUMN)

    # This filter drops no rows, but predicate pushdown lets the reader skip files that contain only other months.
    month_filter = F.col("as_at_month").isin(
        [folder_to_month(month) for month in months]
    )
    return table.merge(rows.filter(month_filter), deduplicate, months)


def apply_load(batch_df: DataFrame, store_dir: str, load_name: str) -> DataFrame:
    """Upsert a batch into the snapshot table, quarantine rows without a valid month, and return the table."""
    spark = batch_df.sparkSession
    invalid_df = batch_df.filter(~is_month("as_at_month").eqNullSafe(True))
    snapshots_df, _ = run_concurrently(
        spark,
        lambda: merge_snapshots(
            open_snapshot_table(spark, store_dir), to_snapshot_rows(batch_df)
        ),
        lambda: write_report(
            invalid_df,
            f"{store_dir}/invalid_month/load={load_name}",
            "rows without a valid month",
        ),
    )
    return snapshots_df.drop("month")


def refresh_monthly_counts(
    records: DataFrame, updates_df: DataFrame, path: str, run_name: str
) -> DataFrame:
    """Recompute counts from ``records`` for the months present in ``updates_df``, and return the full counts table.

    Other month partitions are untouched. Counts are overwritten rather than incremented, so the refresh is
    idempotent. ``written_by`` identifies the run that wrote each row.
    """
    counts_df = count_eois(
        records.filter(F.col("as_at_month").isin(month_list(updates_df))),
        EXPORT_DIMENSIONS,
    )
    labelled_df = counts_df.withColumns(
        {"written_by": F.lit(run_name), "month": month_to_folder("as_at_month")}
    )
    return write_table(
        gathered(labelled_df, "month"), path, ["month"], keep_other_folders=True
    )

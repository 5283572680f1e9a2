"""Aggregate the counts in downloaded extracts and detect revisions between downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful
from visatide.operators.joins import salt_by_id, with_group_totals
from visatide.operators.ordered import OrderedGroups
from visatide.plans.eoi.records import CELL_DIMENSIONS
from visatide.plans.extracts.lines import (
    DOWNLOAD_ORDER,
    GREATEST_WITHHELD,
    LEAST_WITHHELD,
    accepted_lines,
    get_successful_downloads,
)
from visatide.workspace import settle

# Downloads that share these keys are versions of the same data.
_EXPORT_MONTH_KEYS = ("export_id", "asked_month")


def get_versioned_downloads(extracts: DataFrame) -> DataFrame:
    """Return successful downloads with their export ID, requested month and fetch time."""
    return get_successful_downloads(
        extracts.withColumnRenamed("as_at_month", "asked_month"),
        *_EXPORT_MONTH_KEYS,
        "fetched_at",
    )


def filter_latest_download(df: DataFrame) -> DataFrame:
    """Keep the rows of each export month's latest download. Spark drops older ones before the shuffle."""
    latest_first = Window.partitionBy(*_EXPORT_MONTH_KEYS).orderBy(
        *map(F.desc, DOWNLOAD_ORDER)
    )
    return (
        df.withColumn("age", F.rank().over(latest_first)).filter("age = 1").drop("age")
    )


def compute_count_bounds(extracts: DataFrame) -> DataFrame:
    """Sum counts by export month and status, with lower and upper bounds that account for suppressed counts."""
    totals = (
        accepted_lines(get_versioned_downloads(extracts))
        .groupBy(*_EXPORT_MONTH_KEYS, *DOWNLOAD_ORDER, "eoi_status")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("suppressed").alias("suppressed_lines"),
            F.zeroifnull(F.sum("eoi_count")).alias("known"),
        )
    )
    return filter_latest_download(totals).select(
        "export_id",
        F.col("asked_month").alias("as_at_month"),
        "eoi_status",
        "line_count",
        "suppressed_lines",
        (F.col("known") + F.col("suppressed_lines") * LEAST_WITHHELD).alias(
            "low_total"
        ),
        (F.col("known") + F.col("suppressed_lines") * GREATEST_WITHHELD).alias(
            "high_total"
        ),
    )


def find_revisions(extracts: DataFrame) -> DataFrame:
    """List the cells that were added, removed or changed since the previous download of the same export month."""
    lines = settle(
        accepted_lines(_filter_repeat_downloads(extracts)).drop("as_at_month")
    )
    versions = lines.select(*_EXPORT_MONTH_KEYS, *DOWNLOAD_ORDER).distinct()
    version_pairs = (
        OrderedGroups.by_sorting(versions, _EXPORT_MONTH_KEYS, DOWNLOAD_ORDER)
        .with_last_before("old_id", F.col("extract_id"))
        .filter(F.isnotnull("old_id"))
        .select(F.col("extract_id").alias("new_id"), "old_id")
    )
    exploded_pairs = version_pairs.withColumn(
        "extract_id", F.explode(F.array("new_id", "old_id"))
    )
    paired_lines = lines.join(exploded_pairs.hint("shuffle_hash"), "extract_id")

    def get_last_line(id_column: str):
        return F.max(
            F.when(
                F.col("extract_id") == F.col(id_column),
                F.struct("line_no", "eoi_count", "suppressed"),
            )
        )

    cells = paired_lines.groupBy("new_id", "old_id", *CELL_DIMENSIONS).agg(
        get_last_line("old_id").alias("old"), get_last_line("new_id").alias("new")
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(
            F.col("old").dropFields("line_no") != F.col("new").dropFields("line_no"),
            "changed",
        )
    )
    return cells.select(
        F.col("new_id").alias("extract_id"),
        F.col("old_id").alias("previous_extract_id"),
        *CELL_DIMENSIONS,
        change_kind.alias("change_kind"),
        F.col("old.eoi_count").alias("old_count"),
        F.col("new.eoi_count").alias("new_count"),
    ).filter(F.isnotnull("change_kind"))


def _filter_repeat_downloads(extracts: DataFrame) -> DataFrame:
    """Keep export months with multiple downloads. Most have only one, so filter on IDs before parsing payloads."""
    ids = (
        extracts.filter(is_successful())
        .select("export_id", "as_at_month", "extract_id")
        .distinct()
    )
    download_counts = with_group_totals(
        ids,
        ["export_id", "as_at_month"],
        salt_by_id("extract_id"),
        downloads=F.count("*"),
    )
    return get_versioned_downloads(extracts).join(
        download_counts.filter("downloads > 1"), "extract_id", "left_semi"
    )

"""Split releases by state into part files that fit a spreadsheet's row limit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visatide.functions.names import folder_label
from visatide.functions.text import is_non_empty
from visatide.operators.ordered import OrderedGroups
from visatide.plans.releases.delivery import ROW_LIMIT
from visatide.sources.sinks import gathered, write_csv, write_table

log = logging.getLogger(__name__)

_STATE_FILE_KEYS = ("release_month", "state_name")


def plan_parts(df: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Compute the name and size of each release's part files.

    A release within ``row_limit`` is a single part. Larger releases are split by state, then chunked in file order.
    """
    release_counts_df = df.groupBy("release_month").count()
    oversized_releases = (
        release_counts_df.filter(F.col("count") > row_limit)
        .select(F.collect_list("release_month"))
        .scalar()
    )
    exportable_df = (
        df.withColumn(
            "is_split", F.array_contains(oversized_releases, F.col("release_month"))
        )
        .filter("NOT is_split OR state_name IS NOT NULL")
        .select(
            "release_month",
            F.when(F.col("is_split"), F.col("state_name")).alias("state_name"),
            "row_id",
        )
    )
    parts_df = (
        OrderedGroups.by_position(exportable_df, _STATE_FILE_KEYS, "row_id")
        .with_sum_before("rows_before", F.lit(1))
        .groupBy(
            *_STATE_FILE_KEYS,
            (F.floor(F.zeroifnull("rows_before") / row_limit) + 1).alias("part_no"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    # Part 1's suffix depends only on whether part 2 exists, so window over pairs of parts instead of a whole state.
    pair_window = Window.partitionBy(*_STATE_FILE_KEYS, F.ceil(F.col("part_no") / 2))
    suffix = F.when(
        F.max("part_no").over(pair_window) > 1, F.concat(F.lit("part"), "part_no")
    )
    part_name = F.concat_ws(
        "_", F.date_format("release_month", "yyyy-MM'_nero'"), "state_name", suffix
    )
    return parts_df.select(
        *_STATE_FILE_KEYS,
        "part_no",
        part_name.alias("part_name"),
        "row_count",
        "first_row_id",
        "last_row_id",
    )


def write_by_state(
    df: DataFrame, path: str, row_limit: int = ROW_LIMIT, as_csv: bool = False
) -> DataFrame:
    """Write rows partitioned by release and state and read them back. Drop rows without a state and log their count.

    Partition directories use a sanitized label. The original state name stays in the files, so any name round-trips.
    """
    has_state = is_non_empty("state_name")
    labelled_df = gathered(df.filter(has_state), *_STATE_FILE_KEYS).withColumn(
        "state", folder_label(F.col("state_name"))
    )
    write_fn = write_csv if as_csv else write_table
    written_df = write_fn(
        labelled_df, path, ["release_month", "state"], max_rows_per_file=row_limit
    )
    if dropped_count := df.filter(F.isnull("state_name") | ~has_state).count():
        log.warning("Dropped %d rows that have no state", dropped_count)
    return written_df.drop("state")


def summarise_files(written_df: DataFrame) -> DataFrame:
    """Return row, region and file counts and total employment for each written release and state."""
    file_stats_df = written_df.groupBy(
        *_STATE_FILE_KEYS, "region_id", F.col("_metadata.file_path").alias("file")
    ).agg(F.count("*").alias("row_count"), F.sum("employed").alias("employed"))
    return file_stats_df.groupBy(*_STATE_FILE_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("region_id").alias("region_count"),
        F.sum("employed").alias("employed_sum"),
        F.count_distinct("file").alias("file_count"),
    )

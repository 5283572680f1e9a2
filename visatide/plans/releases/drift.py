"""Detect schema drift in a feed's files between consecutive downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.delimited import split_record
from visatide.operators.ordered import OrderedGroups
from visatide.plans.releases.discovery import DOWNLOAD_ORDER
from visatide.workspace import settle


def detect_header_changes(members: DataFrame) -> DataFrame:
    """Report headers from ``extract_member_headers`` that differ from the feed's previous file of the same kind.

    Files share a ``file_kind`` if their paths differ only in case and release month. ``reordered`` indicates that
    the columns common to both headers changed order, which breaks readers that access columns by position.
    """
    headers = members.select(
        "feed_id",
        F.regexp_replace(F.lower("member"), r"\d{4}-\d\d", "YYYY-MM").alias(
            "file_kind"
        ),
        *DOWNLOAD_ORDER,
        "member",
        split_record(F.col("header")).alias("names"),
    )
    history = OrderedGroups.by_sorting(
        settle(headers), ["feed_id", "file_kind"], [*DOWNLOAD_ORDER, "member"]
    )
    with_previous = history.with_last_before(
        "previous", F.struct("archive_id", "names")
    )
    previous_cols = F.col("previous.names")
    current_cols = F.col("names")
    return with_previous.filter(previous_cols != current_cols).select(
        "feed_id",
        "file_kind",
        "archive_id",
        "member",
        F.col("previous.archive_id").alias("previous_archive_id"),
        F.array_except(current_cols, previous_cols).alias("added"),
        F.array_except(previous_cols, current_cols).alias("removed"),
        (
            F.array_intersect(current_cols, previous_cols)
            != F.array_intersect(previous_cols, current_cols)
        ).alias("reordered"),
    )

"""Consolidate overlapping and revised exports into a single table of the latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.operators.latest import get_latest_per_key
from visatide.plans.eoi.records import EXPORT_DIMENSIONS
from visatide.plans.extracts.figures import (
    filter_latest_download,
    get_versioned_downloads,
)
from visatide.plans.extracts.lines import DOWNLOAD_ORDER, accepted_lines
from visatide.workspace import settle


def get_latest_cells(extracts: DataFrame) -> DataFrame:
    """Return one row per cell, taken from the latest download that contains it, even if the count is suppressed.

    Uses only the latest readable download of each export and month, and only its last line for each cell.
    ``export_count`` is the number of exports containing the cell, and ``disputed`` is true if their counts differ.
    """
    lines = settle(accepted_lines(get_versioned_downloads(extracts)))
    versions = lines.select("export_id", "asked_month", *DOWNLOAD_ORDER).distinct()
    latest_lines = lines.join(
        filter_latest_download(versions).select("extract_id"), "extract_id", "left_semi"
    ).drop("asked_month")
    deduplicated = get_latest_per_key(
        latest_lines, ["extract_id", *EXPORT_DIMENSIONS], ["line_no"]
    ).drop("line_no")

    # Use sentinels so that suppressed (-1) and unparseable (-2) counts compare as distinct values.
    comparable_count = F.coalesce(
        "eoi_count", F.when(F.col("suppressed"), -1).otherwise(-2)
    )
    cells = get_latest_per_key(
        deduplicated,
        EXPORT_DIMENSIONS,
        DOWNLOAD_ORDER,
        export_count=F.count_distinct("export_id"),
        disputed=F.min(comparable_count) != F.max(comparable_count),
    )
    return cells.select(
        *EXPORT_DIMENSIONS,
        "extract_id",
        "eoi_count",
        "suppressed",
        "export_count",
        "disputed",
    )

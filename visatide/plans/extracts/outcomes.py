"""Classify the download outcome of each export month and flag those that need a retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful
from visatide.operators.latest import get_latest_per_key
from visatide.plans.extracts.lines import (
    DOWNLOAD_ORDER,
    parse_and_validate_lines,
    get_successful_downloads,
)

_EXPORT_MONTH_KEYS = ("export_id", "as_at_month")
_LINE_COUNT_COLUMNS = ("accepted_lines", "rejected_lines")


def classify_month_outcomes(extracts: DataFrame) -> DataFrame:
    """Classify each export month by its latest download with accepted lines, falling back to its latest attempt.

    The outcome is ``complete``, ``partial`` (some lines rejected), ``empty`` (header only), ``unreadable`` or
    ``failed``. Blank lines count as neither accepted nor rejected.
    """
    has_lines = F.col("accepted_lines") > 0
    has_rejects = F.col("rejected_lines") > 0
    outcome = (
        F.when(~is_successful(), "failed")
        .when(has_lines, F.when(has_rejects, "partial").otherwise("complete"))
        .when(has_rejects, "unreadable")
        .otherwise("empty")
    )
    classified = _summarise_attempts(extracts).withColumns(
        {"has_lines": has_lines, "outcome": outcome}
    )
    selected_attempts = get_latest_per_key(
        classified,
        _EXPORT_MONTH_KEYS,
        ["has_lines", *DOWNLOAD_ORDER],
        attempts=F.count("*"),
    )
    needs_retry = (~F.col("outcome").isin("complete", "empty")).alias("needs_retry")
    return selected_attempts.select(
        *_EXPORT_MONTH_KEYS,
        "attempts",
        "extract_id",
        *_LINE_COUNT_COLUMNS,
        "outcome",
        needs_retry,
    )


def _summarise_attempts(extracts: DataFrame) -> DataFrame:
    lines = parse_and_validate_lines(get_successful_downloads(extracts))
    line_counts = lines.groupBy("extract_id").agg(
        F.count_if(F.isnull("reject_reason")).alias("accepted_lines"),
        F.count_if(F.col("reject_reason") != "blank_line").alias("rejected_lines"),
    )
    attempts = extracts.select(
        *_EXPORT_MONTH_KEYS, *DOWNLOAD_ORDER, "http_status"
    ).distinct()
    return attempts.join(line_counts, "extract_id", "left").fillna(
        0, list(_LINE_COUNT_COLUMNS)
    )

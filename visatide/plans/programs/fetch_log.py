"""A unified view of fetches from all three collectors, and an error log of failed fetches."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful
from visatide.functions.text import replace_non_ascii

# Maps each fetch source to its table name and ID column.
SOURCES = {
    "release": ("release_archives", "archive_id"),
    "quota": ("quota_pages", "page_id"),
    "program": ("program_pages", "page_id"),
}

_FETCH_COLUMNS = ("url", "fetched_at", "http_status", "error")


def union_fetches(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Union the fetches from all sources; ``read_table`` returns a batch or streaming DataFrame for a table name."""
    source_dfs = (
        read_table(table).select(
            F.lit(source).alias("source"),
            F.col(id_col).alias("fetch_id"),
            *_FETCH_COLUMNS,
        )
        for source, (table, id_col) in SOURCES.items()
    )
    return reduce(DataFrame.unionByName, source_dfs)


def build_error_log(fetches: DataFrame) -> DataFrame:
    """Return failed fetches with a severity and a message sanitized for the collector's console.

    A 404 for a release file is expected, because releases are polled before they are published.
    """
    is_release = F.col("source") == "release"
    severity = (
        F.when(is_release & (F.col("http_status") == 404), "DEBUG")
        .when(is_release & F.isnotnull("http_status"), "WARNING")
        .otherwise("ERROR")
    )
    text = F.coalesce("error", F.concat(F.lit("HTTP "), "http_status"))
    is_quota = F.col("source") == "quota"
    message = (
        F.when(is_release, replace_non_ascii(text, ""))
        .when(is_quota, replace_non_ascii(text, "?"))
        .otherwise(text)
    )
    return fetches.filter(~is_successful()).select(
        "source",
        "fetch_id",
        "url",
        "fetched_at",
        severity.alias("severity"),
        message.alias("message"),
    )

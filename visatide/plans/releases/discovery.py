"""Determine each feed's expected release files and select the downloads to ingest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful
from visatide.operators.latest import get_latest_per_key
from visatide.sources.archives import count_files

# Each release has two files, named with the release month and one of these suffixes.
FILE_SUFFIXES = ("_nero.zip", "_nero_for_regional_and_northern_australia.zip")

DOWNLOAD_ORDER = ("fetched_at", "archive_id")


def get_expected_files(run_date: date, months: int) -> dict[str, str]:
    """Map each ``/<folder>/<file>`` path of the last ``months`` releases to its release month.

    A release is published in the folder of the following month.
    """

    def format_month(months_back: int) -> str:
        year, month = divmod(run_date.year * 12 + run_date.month - 1 - months_back, 12)
        return f"{year:04d}-{month + 1:02d}"

    return {
        f"/{format_month(offset - 1)}/{format_month(offset)}{suffix}": format_month(
            offset
        )
        for offset in range(months)
        for suffix in FILE_SUFFIXES
    }


def build_release_calendar(
    archives: DataFrame, run_date: date, months: int
) -> DataFrame:
    """Return the download attempt count and outcome for each feed and expected file."""
    files = F.explode(_build_release_lookup(run_date, months)).alias(
        "expected_path", "release"
    )
    expected = _get_distinct_feeds(archives).select("feed_id", files)
    outcome = (
        F.when(F.bool_or(is_successful()), "downloaded")
        .when(F.bool_or(F.col("http_status") == 404), "not_found")
        .otherwise("failed")
    )
    attempts = (
        archives.withColumn("expected_path", _extract_file_path())
        .filter(F.col("expected_path").isin(list(get_expected_files(run_date, months))))
        .groupBy("feed_id", "expected_path")
        .agg(F.count("*").alias("attempts"), outcome.alias("outcome"))
    )
    joined = expected.join(attempts, ["feed_id", "expected_path"], "left").fillna(
        {"attempts": 0, "outcome": "untried"}
    )
    return joined.select("feed_id", "release", "expected_path", "attempts", "outcome")


def filter_candidate_downloads(
    archives: DataFrame, run_date: date, months: int
) -> DataFrame:
    """Filter to successful downloads of the files expected on ``run_date``, adding ``release`` and ``file_path``."""
    downloads = archives.filter(is_successful()).withColumn(
        "file_path", _extract_file_path()
    )
    release = F.try_element_at(_build_release_lookup(run_date, months), "file_path")
    return downloads.withColumn("release", release).dropna(subset="release")


def verify_archives(candidates: DataFrame) -> DataFrame:
    """Replace each candidate's ``body`` with its ``file_count``, which is null if the archive cannot be unzipped."""
    return count_files(
        candidates.select("feed_id", "release", "file_path", *DOWNLOAD_ORDER, "body")
    )


def get_latest_valid_downloads(verified: DataFrame) -> DataFrame:
    """Return the latest valid download per file, from each feed's most recent release that has a valid download."""
    latest_per_file = get_latest_per_key(
        verified.filter("file_count > 0"), ["feed_id", "file_path"], DOWNLOAD_ORDER
    )
    latest_release = F.max("release").over(Window.partitionBy("feed_id"))
    return (
        latest_per_file.withColumn("newest", latest_release)
        .filter("release = newest")
        .drop("newest")
    )


def summarise_feed_releases(
    archives: DataFrame, latest_downloads: DataFrame
) -> DataFrame:
    """Summarise the ``get_latest_valid_downloads`` output per feed, including feeds with no valid downloads."""
    return (
        _get_distinct_feeds(archives)
        .join(latest_downloads, "feed_id", "left")
        .groupBy("feed_id")
        .agg(
            F.max("release").alias("release"),
            F.isnotnull(F.max("release")).alias("found"),
            F.count("archive_id").alias("archive_count"),
            F.zeroifnull(F.sum("file_count")).alias("file_count"),
        )
    )


def _get_distinct_feeds(archives: DataFrame) -> DataFrame:
    return archives.select("feed_id").distinct()


def _extract_file_path() -> Column:
    return F.regexp_extract("url", r"/[^/]*+/[^/]*+\z", 0)


def _build_release_lookup(run_date: date, months: int) -> Column:
    release_by_path = get_expected_files(run_date, months)
    return F.map_from_arrays(
        F.lit(list(release_by_path)), F.lit(list(release_by_path.values()))
    ).cast("map<string, string>")

"""Entry points for release archive jobs that read from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful_with_content
from visatide.plans.releases import delivery, discovery, drift, ingest, records
from visatide.sources.archives import (
    extract_member_chunks,
    extract_member_headers,
    extract_record_blocks,
)
from visatide.sources.landed import read_archive_files
from visatide.sources.sinks import filter_accepted, write_with_quarantine
from visatide.sources.tables import read_documents, read_table
from visatide.workspace import output_folder

DEFAULT_RUN_DATE = date(2026, 3, 15)


def release_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months_to_check: int = 3,
    row_limit: int = delivery.ROW_LIMIT,
) -> DataFrame:
    """Export each feed's latest release, splitting oversized files by state, and return totals for the written rows."""
    archives = read_table(spark, data_dir, "release_archives")
    folder = output_folder(spark, output_dir, "releases")
    written_records = ingest.ingest_latest(
        archives, folder, run_date, months_to_check, row_limit
    ).records
    return written_records.groupBy(
        "feed_id", "release", "archive_id", "member", "state_name"
    ).agg(F.count("*").alias("row_count"), F.try_sum("employed").alias("employed_sum"))


def release_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months_to_check: int = 3,
    row_limit: int = 1000,
) -> DataFrame:
    """Export the CSV files of each feed's latest release, preserving names and columns, and return the manifest."""
    archives = read_table(spark, data_dir, "release_archives")
    folder = output_folder(spark, output_dir, "releases")
    return ingest.ingest_latest(
        archives, folder, run_date, months_to_check, row_limit
    ).files.drop("path")


def release_calendar(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2026, 2, 1),
    months_to_check: int = 3,
) -> DataFrame:
    """List each feed's expected files for the last ``months_to_check`` months, with their download outcomes."""
    return discovery.build_release_calendar(
        read_table(spark, data_dir, "release_archives"), run_date, months_to_check
    )


def latest_release(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months_to_check: int = 3,
) -> DataFrame:
    """Report each feed's latest valid release, including feeds that have none."""
    archives = read_table(spark, data_dir, "release_archives")
    verified = discovery.verify_archives(
        discovery.filter_candidate_downloads(archives, run_date, months_to_check)
    )
    return discovery.summarise_feed_releases(
        archives, discovery.get_latest_valid_downloads(verified)
    )


def unpack_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zip_folder: str | None = None,
) -> DataFrame:
    """Extract and write the members of all archives in the table or ``zip_folder``, quarantining invalid archives."""
    chunks = extract_member_chunks(
        _read_downloads(spark, data_dir, zip_folder).select("archive_id", "url", "body")
    )
    written_chunks = write_with_quarantine(
        chunks, f"{output_folder(spark, output_dir, 'members')}/members", "problem"
    )
    manifest = written_chunks.filter("chunk_no = 0 OR problem IS NOT NULL")
    outcome = F.coalesce("problem", F.lit("ok")).alias("outcome")
    return manifest.select(
        "archive_id", "member_idx", "member", "size_bytes", "sha256", outcome
    )


def read_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zip_folder: str | None = None,
) -> DataFrame:
    """Load the CSV records from all archives into one typed table, quarantining unreadable input."""
    parsed_records = records.parse_records(
        _read_repartitioned_blocks(spark, data_dir, zip_folder)
    ).drop("record_count")
    path = f"{output_folder(spark, output_dir, 'release-records')}/release_records"
    written_records = write_with_quarantine(
        parsed_records.filter("record_no IS NOT NULL OR problem IS NOT NULL"),
        path,
        "problem",
    )
    return filter_accepted(written_records).select(
        "archive_id", "member", "record_no", *records.RECORD_COLUMNS
    )


def release_column_types(
    spark: SparkSession, data_dir: str, zip_folder: str | None = None
) -> DataFrame:
    """Infer each release file's column types from all its values, for pinning schemas and detecting drift."""
    return records.infer_column_types(
        _read_repartitioned_blocks(spark, data_dir, zip_folder)
    )


def release_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, removed or reordered in a feed's files between consecutive downloads."""
    return _detect_schema_drift(read_documents(spark, data_dir, "release_archives"))


def partner_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in partner site releases, which have no agreed schema."""
    return _detect_schema_drift(read_documents(spark, data_dir, "partner_archives"))


def _detect_schema_drift(archives: DataFrame) -> DataFrame:
    downloads = archives.filter(is_successful_with_content("body")).select(
        "feed_id", *discovery.DOWNLOAD_ORDER, "body"
    )
    return drift.detect_header_changes(extract_member_headers(downloads))


def _read_downloads(
    spark: SparkSession, data_dir: str, zip_folder: str | None = None
) -> DataFrame:
    if zip_folder:
        return read_archive_files(spark, zip_folder)
    return read_documents(spark, data_dir, "release_archives").filter(
        is_successful_with_content("body")
    )


def _read_repartitioned_blocks(
    spark: SparkSession, data_dir: str, zip_folder: str | None
) -> DataFrame:
    return records.repartition_blocks(
        extract_record_blocks(
            _read_downloads(spark, data_dir, zip_folder).select("archive_id", "body")
        )
    )

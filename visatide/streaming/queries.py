"""Entry points for the streaming jobs.

Given a ``landing_dir``, a job processes the files that have arrived there since its last run with the same
``output_dir``. Otherwise, it is backfilled by replaying the source tables in several deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.plans.programs.fetch_log import SOURCES
from visatide.sources.sinks import filter_accepted
from visatide.sources.tables import read_table
from visatide.streaming.eoi_counts import COUNTED_COLUMNS, update_counts
from visatide.streaming.extracts import ingest_extracts
from visatide.streaming.fetch_health import update_health
from visatide.streaming.outages import update_outages
from visatide.streaming.releases import ingest_releases
from visatide.streaming.runner import replay
from visatide.streaming.status_board import update_board
from visatide.workspace import output_folder

NUM_DELIVERIES = 3


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Incrementally ingest CSV extracts into a table partitioned by month, and return a monthly summary."""
    lines = _run_job(
        spark,
        partial(ingest_extracts, spark),
        {"eoi_extracts": ["*"]},
        data_dir,
        output_dir,
        landing_dir,
    )
    by_month = filter_accepted(lines).groupBy("as_at_month")
    return by_month.agg(
        F.count_distinct("extract_id").alias("extract_count"),
        F.count("*").alias("line_count"),
        F.count_if("suppressed").alias("suppressed_lines"),
        F.zeroifnull(F.sum("eoi_count")).alias("known_total"),
    )


def stream_eoi_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update EOI counts by month, visa type and status as new records, duplicates and corrections arrive."""
    inputs = {"eoi_records": COUNTED_COLUMNS}
    return _run_job(
        spark,
        partial(update_counts, spark),
        inputs,
        data_dir,
        output_dir,
        landing_dir,
        arrival="loaded_at",
    )


def stream_status_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update the status board with each program's latest status as fetched pages arrive."""
    programs = read_table(spark, data_dir, "state_programs")
    rules = read_table(spark, data_dir, "status_rules")
    job = partial(update_board, programs, rules)
    return _run_job(
        spark, job, {"program_pages": ["*"]}, data_dir, output_dir, landing_dir
    )


def stream_release_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Incrementally extract archives, replacing a file's records when a newer download of it arrives."""
    job = partial(ingest_releases, spark)
    catalog = _run_job(
        spark, job, {"release_archives": ["*"]}, data_dir, output_dir, landing_dir
    )
    return catalog.select("feed_id", "url", "archive_id", "csv_members", "record_count")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update daily failure metrics for the release, quota and program collectors as fetches arrive."""
    inputs = {
        table: [key, "fetched_at", "http_status"] for table, key in SOURCES.values()
    }
    return _run_job(
        spark, partial(update_health, spark), inputs, data_dir, output_dir, landing_dir
    )


def stream_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Detect program site outages and recoveries in the fetch stream."""
    return _run_job(
        spark,
        partial(update_outages, spark),
        {"program_pages": ["*"]},
        data_dir,
        output_dir,
        landing_dir,
    )


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    inputs: Mapping[str, list[str]],
    data_dir: str,
    output_dir: str | None,
    landing_dir: str | None,
    arrival: str = "fetched_at",
) -> DataFrame:
    """Run or backfill ``job``. ``inputs`` lists the tables and columns it reads, so a backfill copies only those."""
    work_dir = output_folder(spark, output_dir, "stream")
    run_job = partial(job, store_dir=f"{work_dir}/store")
    if landing_dir:
        return run_job(landing_dir)
    source_tables = {
        name: read_table(spark, data_dir, name).select(*columns)
        for name, columns in inputs.items()
    }
    return replay(source_tables, arrival, work_dir, run_job, NUM_DELIVERIES)

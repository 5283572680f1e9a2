"""Program page jobs that run on a directory of collected tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions import markup
from visatide.plans.eoi.export import export_counts
from visatide.plans.eoi.records import EXPORT_HEADERS, Selection
from visatide.plans.programs import fetch_log, rules, status
from visatide.sources.sinks import write_table
from visatide.sources.tables import read_documents, read_table
from visatide.workspace import output_folder, run_concurrently, settle


def program_status_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each program's status per collection run, and write the latest run as a CSV snapshot."""
    classified = _read_and_classify_pages(spark, data_dir, keep_unwatched=True)
    programs = read_table(spark, data_dir, "state_programs")
    return status.publish_snapshot(
        classified, programs, output_folder(spark, output_dir, "program-status")
    )


def titled_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the full EOI export and the latest status snapshot as CSV, and return the records read back."""
    export_dir = output_folder(spark, output_dir, "deliverables")
    records = read_table(spark, data_dir, "eoi_records")
    programs = read_table(spark, data_dir, "state_programs")

    def write_status() -> DataFrame:
        runs = status.get_status_per_run(
            _read_and_classify_pages(spark, data_dir, keep_unwatched=True), programs
        )
        return status.write_latest_run(settle(runs), f"{export_dir}/status")

    counts, statuses = run_concurrently(
        spark,
        lambda: export_counts(
            records, Selection(), (), f"{export_dir}/eoi", run_date or date.today()
        ),
        write_status,
    )
    snapshot = _as_records("status", statuses, status.SNAPSHOT_HEADERS.values())
    return _as_records("eoi", counts.rows, EXPORT_HEADERS).union(snapshot)


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each program page with its state's keyword rules, and include the first matching rule's ID."""
    return _read_and_classify_pages(spark, data_dir).select(
        "page_id", "state", "reachable", "rule_id", "status"
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword rule matches, determines the status, or is shadowed by an earlier rule."""
    pages = read_documents(spark, data_dir, "program_pages")
    return rules.compute_rule_coverage(
        pages, read_table(spark, data_dir, "status_rules")
    )


def status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each program's status history as validity intervals."""
    path = f"{output_folder(spark, output_dir, 'status-history')}/status_history"
    return write_table(
        status.build_status_intervals(_read_and_classify_pages(spark, data_dir)), path
    )


def pool_by_program_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count EOIs by their state's program status as of each record's load time."""
    records = read_table(spark, data_dir, "eoi_records")
    programs = read_table(spark, data_dir, "state_programs")
    return status.count_pool_by_status(
        records, _read_and_classify_pages(spark, data_dir), programs
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lowercase text from raw web pages for keyword matching."""
    return read_documents(spark, data_dir, "pages").select(
        "page_id", markup.extract_page_text("html").alias("page_text")
    )


def fetch_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the failed fetches of releases, quota pages and program pages into one log."""
    return fetch_log.build_error_log(
        fetch_log.union_fetches(partial(read_table, spark, data_dir))
    )


def _as_records(export_name: str, rows: DataFrame, titles: Iterable[str]) -> DataFrame:
    cells = F.array(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in rows.columns)
    )
    header = rows.sparkSession.range(1).select(F.lit(True), F.lit(list(titles)))
    records = header.union(rows.select(F.lit(False), cells))
    return records.select(F.lit(export_name), "*").toDF(
        "deliverable", "is_header", "cells"
    )


def _read_and_classify_pages(
    spark: SparkSession, data_dir: str, keep_unwatched: bool = False
) -> DataFrame:
    programs = read_table(spark, data_dir, "state_programs")
    keyword_rules = read_table(spark, data_dir, "status_rules")
    pages = read_documents(spark, data_dir, "program_pages")
    return rules.classify_pages(pages, programs, keyword_rules, keep_unwatched)

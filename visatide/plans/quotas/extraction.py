"""Run the national and state extractions, write their tables and failures, and summarize each collection run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import tabulate
from visatide.functions.delimited import join_record
from visatide.operators.latest import get_latest_per_key
from visatide.plans.quotas.allocations import FETCH_ORDER
from visatide.plans.quotas.tables import (
    national_tables,
    state_tables,
    explode_table_cells,
)
from visatide.sources.sinks import (
    filter_accepted,
    write_report,
    write_table,
    write_with_quarantine,
)
from visatide.workspace import run_concurrently, settle


def extract_national(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the national tables with one row per cell, and quarantine failed pages with their failure reason."""
    return write_with_quarantine(
        explode_table_cells(national_tables(pages)),
        f"{output_dir}/national_quotas",
        "failure",
    )


def extract_states(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the state tables with one row per cell, and quarantine failed pages with their failure reason."""
    return write_with_quarantine(
        explode_table_cells(state_tables(pages)),
        f"{output_dir}/state_allocations",
        "failure",
    )


def drop_placeholder_rows(extracted: DataFrame) -> DataFrame:
    """Drop placeholder rows that represent a failed page or an empty table."""
    return filter_accepted(extracted).filter(F.isnotnull("col_idx"))


def run_quota_extractions(pages: DataFrame, output_dir: str) -> DataFrame:
    """Run both extractions, return whether each found a table per run, and report runs where either did not.

    The extractions are separate Spark jobs, and each runs to completion even if the other fails.
    """
    jobs = [
        partial(extract, pages, output_dir)
        for extract in (extract_national, extract_states)
    ]
    national_cells, state_cells = (
        filter_accepted(extracted)
        for extracted in run_concurrently(pages.sparkSession, *jobs)
    )
    tagged_rows = (
        pages.select("run_id", F.lit("page").alias("seen"))
        .union(national_cells.select("run_id", F.lit("national")))
        .union(state_cells.select("run_id", F.lit("state")))
    )
    national_ok = F.bool_or(F.col("seen") == "national")
    state_ok = F.bool_or(F.col("seen") == "state")
    summary = tagged_rows.groupBy("run_id").agg(
        national_ok.alias("national_ok"),
        state_ok.alias("state_ok"),
        (national_ok & state_ok).alias("all_ok"),
        (national_ok | state_ok).alias("any_ok"),
        F.count_if(F.col("seen") == "page").alias("page_count"),
    )
    runs = write_table(summary, f"{output_dir}/runs")
    write_report(
        runs.filter("NOT all_ok"),
        f"{output_dir}/failed_runs",
        "runs in which an extraction failed",
    )
    return runs


def render_latest_tables_as_csv(pages: DataFrame) -> DataFrame:
    """Render the latest non-empty table for each page kind as a ``csv`` string, ignoring failed pages."""

    def format_csv_row(row: Column) -> Column:
        return join_record(tabulate(F.array_size("names"), lambda i: F.get(row, i)))

    extractors = {"national": national_tables, "state": state_tables}
    jobs = (
        partial(_find_latest_table, pages, kind, extract)
        for kind, extract in extractors.items()
    )
    latest_tables = DataFrame.unionByName(*run_concurrently(pages.sparkSession, *jobs))
    return latest_tables.select(
        "page_kind",
        "page_id",
        "fetched_at",
        F.array_size("body").alias("row_count"),
        F.array_size("names").alias("column_count"),
        F.concat_ws(
            "\n", join_record("names"), F.transform("body", format_csv_row)
        ).alias("csv"),
    )


def _find_latest_table(
    pages: DataFrame, kind: str, extract: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the latest non-empty table, parsing the last day first and widening the lookback exponentially as needed."""
    fetch_date = F.to_date("fetched_at")
    min_date, max_date = (
        pages.filter(F.col("page_kind") == kind)
        .agg(F.min(fetch_date), F.max(fetch_date))
        .first()
    )
    days_scanned = 0
    while True:
        end_date, start_date = (
            F.date_sub(F.lit(max_date).cast("date"), days)
            for days in (days_scanned, 8 * days_scanned)
        )
        tables = extract(
            pages.filter(fetch_date.between(start_date, end_date))
        ).withColumn("page_kind", F.lit(kind))
        latest_table = settle(
            get_latest_per_key(
                tables.filter(F.array_size("body") > 0), ["page_kind"], FETCH_ORDER
            )
        )
        days_scanned = 8 * days_scanned + 1
        if (
            max_date is None
            or days_scanned > (max_date - min_date).days
            or not latest_table.isEmpty()
        ):
            return latest_table

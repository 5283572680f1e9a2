"""Program status per collection run and over time, from classified pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.operators.joins import lookup_join, salt_by_hash
from visatide.operators.ordered import OrderedGroups, as_of_join
from visatide.plans.programs.rules import FETCH_ORDER
from visatide.sources.sinks import write_report, write_table, write_csv_with_headers
from visatide.workspace import run_concurrently, settle

# Maps snapshot columns to the CSV headers that downstream consumers expect.
SNAPSHOT_HEADERS = {
    "state": "State",
    "program": "Program",
    "link": "Link",
    "status": "Status",
    "visas": "Visas",
    "last_checked": "Last Checked",
}


def get_status_per_run(classified: DataFrame, programs: DataFrame) -> DataFrame:
    """Return each monitored program's status per run, preferring the page at its primary link over the fallback.

    Each run is first reduced to one page per monitored state, so its row size is bounded by the number of programs.
    """
    is_primary = F.col("url") == F.col("link")
    is_usable = F.col("reachable") & (
        is_primary | (F.col("url") == F.col("fallback_link"))
    )
    per_state = classified.groupBy("run_id", "state").agg(
        F.max("fetched_at").alias("checked_at"),
        F.max(
            F.when(
                is_usable,
                F.struct(is_primary.alias("is_main"), *FETCH_ORDER, "url", "status"),
            )
        ).alias("page"),
    )
    per_run = per_state.groupBy("run_id").agg(
        F.max("checked_at").alias("checked_at"),
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull("page"), F.struct("state", "page")))
        ).alias("pages"),
    )
    monitored_programs = programs.select(
        F.collect_list(F.struct("state", "program", "link", "default_status", "visas"))
    ).scalar()
    page = F.try_element_at("pages", "state")
    return (
        per_run.withColumn("watched", monitored_programs)
        .select("run_id", "checked_at", "pages", F.inline("watched"))
        .select(
            "run_id",
            "state",
            "program",
            F.coalesce(page["url"], "link").alias("link"),
            F.coalesce(page["status"], "default_status").alias("status"),
            "visas",
            F.substring(
                F.col("checked_at").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
            ).alias("last_checked"),
        )
    )


def write_latest_run(runs: DataFrame, path: str) -> DataFrame:
    """Write the latest run from ``get_status_per_run`` as a single CSV file, one row per program, and read it back."""
    latest_run_id = runs.select(
        F.max_by("run_id", F.struct("last_checked", "run_id"))
    ).scalar()
    return write_csv_with_headers(
        runs.filter(F.col("run_id") == latest_run_id).repartition(1),
        path,
        SNAPSHOT_HEADERS,
    )


def publish_snapshot(
    classified: DataFrame, programs: DataFrame, output_dir: str
) -> DataFrame:
    """Write the statuses of all runs, overwrite the CSV snapshot with the latest run, and report unreachable pages."""
    pages = settle(classified)

    def write_statuses() -> DataFrame:
        runs = write_table(get_status_per_run(pages, programs), f"{output_dir}/runs")
        write_latest_run(runs, f"{output_dir}/snapshot")
        return runs

    unreachable = pages.filter("NOT reachable").select(
        "run_id", "state", "page_id", "url", "http_status", "error"
    )
    runs, _ = run_concurrently(
        pages.sparkSession,
        write_statuses,
        lambda: write_report(
            unreachable, f"{output_dir}/unreachable_pages", "unreachable pages"
        ),
    )
    return runs


def build_status_intervals(classified: DataFrame) -> DataFrame:
    """Return each state's intervals of unchanged status; failed fetches neither start nor end an interval."""
    intervals = OrderedGroups.by_sorting(
        settle(_build_status_timeline(classified)), ["state"], FETCH_ORDER
    ).runs("status")
    return intervals.selectExpr(
        "state",
        "run_no AS spell_no",
        "status",
        "row_count AS page_count",
        "first.fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
    )


def count_pool_by_status(
    records: DataFrame, classified: DataFrame, programs: DataFrame
) -> DataFrame:
    """Count records and EOIs by their state's program status as of each record's load time."""
    salt = salt_by_hash("record_id")
    load_events = records.selectExpr(
        "nominated_state AS state",
        "loaded_at AS at",
        "record_id",
        "eoi_id",
        "eoi_status",
    )
    monitored_events = lookup_join(
        load_events, programs.select("state"), ["state"], salt, "inner"
    )
    timeline = _build_status_timeline(classified).withColumnsRenamed(
        {"fetched_at": "at", "status": "program_status"}
    )
    return (
        as_of_join(
            monitored_events.distinct(), timeline, ["state"], "at", "page_id", salt
        )
        .groupBy("state", "program_status", "eoi_status")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("eoi_id").alias("eoi_count"),
        )
    )


def _build_status_timeline(classified: DataFrame) -> DataFrame:
    return classified.filter("reachable").select("state", *FETCH_ORDER, "status")

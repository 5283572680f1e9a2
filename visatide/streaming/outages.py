"""Detect program site outages, defined as runs of consecutive failed fetches of the same URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful_with_content
from visatide.operators.joins import lookup_join, salt_by_hash
from visatide.operators.ordered import OrderedGroups
from visatide.plans.programs.rules import FETCH_ORDER
from visatide.sources.sinks import observe_metrics, gathered, write_table
from visatide.sources.versioned import VersionedTable
from visatide.streaming.runner import drain, read_landed
from visatide.workspace import settle

MIN_FAILURES = 2

# The partitioning of existing failure run tables depends on this value.
_URL_BUCKETS = 256


def update_outages(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Update and return the outages.

    A late-arriving fetch can extend, split or create an outage, so the job stores a narrow log of all fetches and
    retains single-failure runs. Runs that ended before a URL's earliest fetch in the batch are final. Only the
    remaining runs are recomputed, and only the buckets containing the batch's URLs are rewritten.
    """
    pages = read_landed(spark, landing_dir, "program_pages")
    stream = pages.select(
        "url", *FETCH_ORDER, (~is_successful_with_content("html")).alias("failed")
    )
    table = open_failure_run_table(spark, store_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observed, get_metric = observe_metrics(
            batch.withColumn("batch", F.lit(batch_id)),
            buckets=F.collect_set(_url_bucket()),
        )
        log = write_table(
            observed, f"{store_dir}/fetches", ["batch"], keep_other_folders=True
        )
        buckets = get_metric("buckets") or []
        if (stored_runs := table.read(buckets)) is None:
            table.replace(gathered(_find_failure_runs(log), "bucket"))
        elif buckets:
            table.replace(
                gathered(
                    _recompute_failure_runs(
                        stored_runs, log, log.filter(F.col("batch") == batch_id)
                    ),
                    "bucket",
                ),
                buckets,
            )

    drain(stream, store_dir, process_batch)
    return (
        table.read()
        .filter(F.col("row_count") >= MIN_FAILURES)
        .selectExpr(
            "url",
            "first.page_id AS first_page_id",
            "first.fetched_at AS started_at",
            "last.fetched_at AS last_failed_at",
            "row_count AS failure_count",
            "next.fetched_at AS recovered_at",
        )
    )


def open_failure_run_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Open the table of all failure runs, partitioned by URL hash ``bucket``."""
    return VersionedTable(spark, f"{store_dir}/failure_runs_by_url", partition="bucket")


def _url_bucket() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(_URL_BUCKETS)).cast("string")


def _find_failure_runs(fetches: DataFrame) -> DataFrame:
    runs = OrderedGroups.by_sorting(
        fetches.select("url", *FETCH_ORDER, "failed"), ["url"], FETCH_ORDER
    ).runs("failed")
    return (
        runs.filter("failed")
        .drop("failed", "run_no")
        .withColumn("bucket", _url_bucket())
    )


def _recompute_failure_runs(
    stored_runs: DataFrame, log: DataFrame, batch: DataFrame
) -> DataFrame:
    """Recompute each URL's runs from its first new fetch or, if earlier, the start of a run that it may affect."""
    sort_key = F.struct(*FETCH_ORDER)
    first_new_fetches = settle(
        batch.groupBy("url").agg(F.min(sort_key).alias("resume"))
    )
    runs = lookup_join(stored_runs, first_new_fetches, ["url"], salt_by_hash("first"))
    is_final = F.isnull("resume") | (F.col("next") < F.col("resume")).eqNullSafe(True)

    resume_points = first_new_fetches.union(
        runs.filter(~is_final).select("url", "first")
    )
    resume_points = settle(
        resume_points.groupBy("url").agg(F.min("resume").alias("resume"))
    )
    recent_fetches = log.filter(
        F.col("fetched_at") >= resume_points.select(F.min("resume.fetched_at")).scalar()
    )
    affected_fetches = lookup_join(
        recent_fetches, resume_points, ["url"], salt_by_hash("page_id"), "inner"
    ).filter(sort_key >= F.col("resume"))
    return (
        runs.filter(is_final)
        .drop("resume")
        .unionByName(_find_failure_runs(affected_fetches))
    )

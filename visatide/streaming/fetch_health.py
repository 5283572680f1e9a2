"""Daily fetch failure metrics for all three collectors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful
from visatide.operators.latest import get_latest_per_key
from visatide.plans.programs.fetch_log import union_fetches
from visatide.sources.versioned import VersionedTable
from visatide.streaming.runner import drain, read_landed

# HTTP status codes indicating that a site has blocked or rate-limited a collector.
BLOCKING_STATUSES = (403, 429)


def update_health(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Update and return the fetch metrics per source and day.

    The streaming aggregation holds one state row per source and day. Its counts never decrease, so the upsert
    keeps the row with the highest fetch count for each key.
    """
    daily_metrics = (
        union_fetches(partial(read_landed, spark, landing_dir))
        .groupBy("source", F.to_date("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~is_successful()).alias("failures"),
            F.count_if(F.isnull("http_status")).alias("no_answer"),
            F.count_if(F.col("http_status").isin(*BLOCKING_STATUSES)).alias("blocked"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("fetches"))
    )
    table = VersionedTable(spark, f"{store_dir}/daily_health")

    def process_batch(updated_metrics: DataFrame, _: int) -> None:
        table.merge(
            updated_metrics,
            lambda df: get_latest_per_key(df, ["source", "fetch_day"], ["fetches"]),
        )

    drain(daily_metrics, store_dir, process_batch, mode="update")
    return table.read()

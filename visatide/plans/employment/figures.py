"""Current employment figures, revisions between releases and year-over-year growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.operators.joins import lookup_join, salt_by_hash
from visatide.operators.latest import get_latest_per_key
from visatide.sources.sinks import write_report
from visatide.sources.versioned import VersionedTable
from visatide.workspace import run_concurrently, settle

OBSERVATION_KEYS = ("region_id", "occupation_group", "obs_month")

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_TOTAL_GROUP_KEYS = {
    "region_total": ["region_id", "obs_month"],
    "group_total": ["occupation_group", "obs_month"],
    "month_total": ["obs_month"],
}

# Each row holds two short keys and a number, so this caps the broadcast at tens of megabytes.
_MAX_BROADCAST_TOTALS = 500_000


def filter_latest_release(df: DataFrame) -> DataFrame:
    """Filter to the rows of the latest release month."""
    return df.filter(
        F.col("release_month") == df.select(F.max("release_month")).scalar()
    )


def apply_releases(df: DataFrame, store_dir: str) -> DataFrame:
    """Upsert each release in ``df``, oldest first, and return the table. Releases are monthly, so there are few."""
    months = sorted(row[0] for row in df.select("release_month").distinct().collect())
    if not months:
        return apply_release(df, store_dir, "none")
    for month in months:
        merged_df = apply_release(
            df.filter(F.col("release_month") == month), store_dir, str(month)
        )
    return merged_df


def apply_release(
    release_df: DataFrame, store_dir: str, release_name: str
) -> DataFrame:
    """Upsert a release into the latest-figures table, quarantine rows with a null key, and return the table.

    The latest release always takes precedence, so the upsert is idempotent and releases can arrive out of order.
    """
    spark = release_df.sparkSession
    updates_df = release_df.filter(_has_non_null_keys()).select(
        *OBSERVATION_KEYS,
        "state_name",
        "employed",
        "release_month",
        "row_id",
        F.year("obs_month").cast("string").alias("year"),
        F.col("release_month").alias("first_release"),
    )

    def deduplicate(combined_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            combined_df,
            OBSERVATION_KEYS,
            ["release_month", "row_id"],
            first_release=F.min("first_release"),
        )

    quarantine_path = f"{store_dir}/null_key/release={release_name}"
    merged_df, _ = run_concurrently(
        spark,
        lambda: VersionedTable(spark, f"{store_dir}/figures", partition="year").merge(
            updates_df, deduplicate
        ),
        lambda: write_report(
            release_df.filter(~_has_non_null_keys()),
            quarantine_path,
            "rows with a null key",
        ),
    )
    return merged_df.drop("row_id", "year")


def find_revisions(df: DataFrame) -> DataFrame:
    """Return the figures that changed since the previous release that reported them."""
    valid_df = df.filter(_has_non_null_keys()).select(
        *OBSERVATION_KEYS, "release_month", "row_id", "employed"
    )
    release_window = Window.partitionBy(*OBSERVATION_KEYS).orderBy("release_month")
    lagged_df = get_latest_per_key(
        valid_df, [*OBSERVATION_KEYS, "release_month"], ["row_id"]
    ).select(
        *OBSERVATION_KEYS,
        "release_month",
        F.lag("release_month").over(release_window).alias("previous_release"),
        F.lag("employed").over(release_window).alias("previous_employed"),
        "employed",
    )
    return lagged_df.withColumn(
        "revision", F.col("employed") - F.col("previous_employed")
    ).filter("revision <> 0")


def compute_yearly_growth(df: DataFrame) -> DataFrame:
    """Aggregate the latest release by state, occupation group and month, and compute year-over-year growth."""
    totals_df = (
        _get_latest_observations(df)
        .dropna(subset="state_name")
        .groupBy("state_name", "occupation_group", "obs_month")
        .agg(F.sum("employed").alias("employed"), F.count("*").alias("region_count"))
    )
    series_keys = ["state_name", "occupation_group"]
    prior_year_df = totals_df.select(
        *series_keys,
        F.col("obs_month").alias("year_ago"),
        F.col("employed").alias("employed_year_ago"),
    )
    growth = F.try_divide(
        F.col("employed") - F.col("employed_year_ago"), "employed_year_ago"
    )
    joined_df = totals_df.withColumn("year_ago", F.add_months("obs_month", -12)).join(
        prior_year_df, [*series_keys, "year_ago"], "left"
    )
    return joined_df.drop("year_ago").withColumn("growth", growth)


def compute_location_quotients(df: DataFrame) -> DataFrame:
    """Compute location quotients for the latest release: a group's regional share divided by its overall share.

    Totals are pre-aggregated and joined back to avoid shuffling an entire month or group to a single task.
    """
    joined_df = observations_df = settle(_get_latest_observations(df))
    for name, keys in _TOTAL_GROUP_KEYS.items():
        totals_df = settle(
            observations_df.groupBy(*keys).agg(F.sum("employed").alias(name))
        )
        joined_df = lookup_join(
            joined_df,
            totals_df,
            keys,
            salt_by_hash(*OBSERVATION_KEYS),
            most_broadcast_rows=_MAX_BROADCAST_TOTALS,
        )
    quotient = F.try_divide(
        F.try_divide("employed", "region_total"),
        F.try_divide("group_total", "month_total"),
    )
    return joined_df.select(
        *OBSERVATION_KEYS,
        "state_name",
        "employed",
        *_TOTAL_GROUP_KEYS,
        quotient.alias("location_quotient"),
    )


def aggregate_current_employment(df: DataFrame) -> DataFrame:
    """Sum the latest release's figures for its release month, by state and occupation group."""
    current_month_df = filter_latest_release(df).filter(
        "obs_month = release_month AND region_id IS NOT NULL"
    )
    series_keys = ["region_id", "occupation_group"]
    latest_df = get_latest_per_key(
        current_month_df.select(*series_keys, "row_id", "state_name", "employed"),
        series_keys,
        ["row_id"],
    )
    return latest_df.groupBy("state_name", "occupation_group").agg(
        F.sum("employed").alias("employed")
    )


def estimate_quantiles(df: DataFrame, percents: list[int]) -> DataFrame:
    """Compute approximate employment percentiles per release and state using mergeable sketches."""
    estimates = F.percentile_approx(
        "employed", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        df.filter(F.isnotnull("employed"))
        .groupBy("release_month", "state_name")
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(percents), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("pct", "employed"))
        .select("release_month", "state_name", "pct", "value_count", "employed")
    )


def _get_latest_observations(df: DataFrame) -> DataFrame:
    """Deduplicate the latest release to the last row per observation key, then drop null figures."""
    valid_df = (
        filter_latest_release(df)
        .filter(_has_non_null_keys())
        .select(*OBSERVATION_KEYS, "row_id", "state_name", "employed")
    )
    return (
        get_latest_per_key(valid_df, OBSERVATION_KEYS, ["row_id"])
        .dropna(subset="employed")
        .drop("row_id")
    )


def _has_non_null_keys() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in OBSERVATION_KEYS))

"""Backtest short-term employment forecasts on the latest release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.operators.latest import get_latest_per_key
from visatide.plans.employment.figures import OBSERVATION_KEYS, filter_latest_release

MIN_HISTORY_MONTHS = 12

# Weights decay by this factor per month of age, so the fit can adapt to changes in trend.
_DISCOUNT_FACTOR = 0.9
_MIN_WEIGHT = 1e-6


def backtest(employment: DataFrame, horizon: int) -> DataFrame:
    """Forecast each series' last ``horizon`` months from earlier months and return forecasts alongside actuals.

    Employment growth is multiplicative, so the trend is log-linear. Weighted least squares needs only
    five sums, so a single aggregation fits all series.
    """
    observations = (
        filter_latest_release(employment)
        .select(*OBSERVATION_KEYS, "release_month", "row_id", "employed")
        .dropna()
    )
    series = (
        get_latest_per_key(
            observations.filter("obs_month <= release_month"),
            OBSERVATION_KEYS,
            ["row_id"],
        )
        .withColumn("cutoff", F.add_months("release_month", -horizon))
        .withColumns(
            {
                "is_history": F.col("obs_month") <= F.col("cutoff"),
                "t": F.months_between("obs_month", "cutoff"),
                "y": F.log1p(F.greatest("employed", F.lit(0))),
            }
        )
    )
    t, y = F.col("t"), F.col("y")
    weight = F.when(
        F.col("is_history"), F.greatest(F.pow(_DISCOUNT_FACTOR, -t), F.lit(_MIN_WEIGHT))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = F.coalesce(
        F.try_divide(
            weighted_mean(t * y) - weighted_mean(t) * weighted_mean(y),
            weighted_mean(t * t) - weighted_mean(t) * weighted_mean(t),
        ),
        F.lit(0.0),
    )
    trends = series.groupBy("region_id", "occupation_group").agg(
        F.count_if("is_history").alias("history_months"),
        slope.alias("slope"),
        (weighted_mean(y) - slope * weighted_mean(t)).alias("level"),
        F.max(F.when(F.col("is_history"), y)).alias("peak"),
        F.collect_list(
            F.when(~F.col("is_history"), F.struct("obs_month", "employed", "t"))
        ).alias("held_out"),
    )
    # Cap forecasts at about e times the series' peak to limit extrapolation from noisy data.
    forecast = F.expm1(
        F.greatest(
            F.least(F.col("level") + F.col("slope") * t, F.col("peak") + 1), F.lit(0.0)
        )
    )
    return (
        trends.filter(F.col("history_months") >= MIN_HISTORY_MONTHS)
        .select("*", F.inline("held_out"))
        .select(
            *OBSERVATION_KEYS,
            F.col("employed").alias("actual"),
            forecast.alias("forecast"),
        )
    )

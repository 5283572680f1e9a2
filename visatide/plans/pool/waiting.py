"""Survival analysis of EOI time to invitation.

Averaging over invited EOIs underestimates the wait because it excludes those that are still waiting or were closed.
The Aalen-Johansen estimator keeps each EOI in the risk set for as long as it was observed waiting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.plans.eoi.records import (
    CLOSED,
    INVITED,
    LODGED,
    SUBMITTED,
    get_monthly_snapshots,
    parse_points,
)

_PROFILE_KEYS = ("visa_type", "points")


def compute_invitation_curves(records: DataFrame) -> DataFrame:
    """Estimate the cumulative probability of invitation by months waited, per visa type and points at entry."""
    event_counts = (
        _compute_wait_durations(records)
        .groupBy(*_PROFILE_KEYS, "months_waited")
        .agg(
            F.count("*").alias("ended"),
            F.count_if("invited").alias("invited"),
            F.count_if("closed").alias("closed"),
        )
    )
    asc_window = Window.partitionBy(*_PROFILE_KEYS).orderBy("months_waited")
    desc_window = Window.partitionBy(*_PROFILE_KEYS).orderBy(F.desc("months_waited"))
    conditional_survival = F.expr("1 - (invited + closed) / at_risk")
    prior_survival = F.product(conditional_survival).over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        event_counts.withColumn("at_risk", F.sum("ended").over(desc_window))
        .withColumn("still_waiting", F.coalesce(prior_survival, F.lit(1.0)))
        .withColumn(
            "chance_invited",
            F.sum(F.expr("still_waiting * invited / at_risk")).over(asc_window),
        )
        .select(
            *_PROFILE_KEYS,
            "months_waited",
            "at_risk",
            "invited",
            "closed",
            "chance_invited",
        )
    )


def _compute_wait_durations(records: DataFrame) -> DataFrame:
    """Return the wait duration and outcome of each EOI first seen as submitted. Lodgement implies an invitation."""

    def first_month_with_status(*statuses: str) -> Column:
        return F.min(F.when(F.col("eoi_status").isin(*statuses), F.col("month")))

    snapshots = get_monthly_snapshots(records, "eoi_status", *_PROFILE_KEYS)
    milestones = snapshots.groupBy("eoi_id").agg(
        F.min(F.struct("month", "eoi_status", *_PROFILE_KEYS)).alias("entry"),
        first_month_with_status(INVITED, LODGED).alias("invited_in"),
        first_month_with_status(INVITED, LODGED, CLOSED).alias("left_in"),
        F.max("month").alias("last_seen"),
    )
    is_invited = F.col("invited_in").eqNullSafe(F.col("left_in"))
    durations = milestones.filter(F.col("entry.eoi_status") == SUBMITTED).select(
        "entry.visa_type",
        parse_points("entry.points").alias("points"),
        F.expr("coalesce(left_in, last_seen) - entry.month").alias("months_waited"),
        (F.isnotnull("left_in") & is_invited).alias("invited"),
        (F.isnotnull("left_in") & ~is_invited).alias("closed"),
    )
    return durations.filter(F.isnotnull("points"))

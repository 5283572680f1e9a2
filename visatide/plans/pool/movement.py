"""Month-over-month EOI changes: status transitions, history spans, pool flows and cohort funnels.

Windows partitioned by EOI run on monthly snapshots, so each partition has at most one row per calendar month,
regardless of how many duplicates and corrections the EOI has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visatide.functions.months import month_number_to_date, month_number
from visatide.plans.eoi.periods import get_available_months
from visatide.plans.eoi.records import (
    INVITED,
    LODGED,
    SUBMITTED,
    filter_valid_months,
    get_monthly_snapshots,
)

_SPAN_COLUMNS = ("eoi_status", "points", "nominated_state")


def monthly_steps(records: DataFrame, *columns: str) -> DataFrame:
    """Return snapshots that have a successor in the next calendar month, with its status as ``next_status``."""
    eoi_window = Window.partitionBy("eoi_id").orderBy("month")
    return (
        get_monthly_snapshots(records, "eoi_status", *columns)
        .withColumns(
            {
                "next_month": F.lead("month").over(eoi_window),
                "next_status": F.lead("eoi_status").over(eoi_window),
            }
        )
        .filter("next_month = month + 1")
        .drop("next_month")
    )


def count_status_transitions(records: DataFrame) -> DataFrame:
    """Count status transitions into each month, with their share of all transitions from the same status."""
    transitions = (
        monthly_steps(records)
        .groupBy(
            "month",
            F.col("eoi_status").alias("from_status"),
            F.col("next_status").alias("to_status"),
        )
        .agg(F.count("*").alias("eoi_count"))
    )
    share = F.col("eoi_count") / F.sum("eoi_count").over(
        Window.partitionBy("month", "from_status")
    )
    return transitions.select(
        month_number_to_date(F.col("month") + 1).alias("period"),
        "from_status",
        "to_status",
        "eoi_count",
        share.alias("share"),
    )


def build_history_spans(records: DataFrame) -> DataFrame:
    """Collapse snapshots into spans of consecutive months with unchanged status, points and state."""
    eoi_window = Window.partitionBy("eoi_id").orderBy("month")
    expected_snapshot = F.lag(
        F.struct((F.col("month") + 1).alias("month"), *_SPAN_COLUMNS)
    ).over(eoi_window)
    is_span_start = ~expected_snapshot.eqNullSafe(F.struct("month", *_SPAN_COLUMNS))
    return (
        get_monthly_snapshots(records, *_SPAN_COLUMNS)
        .withColumns(
            {
                "starts": is_span_start.cast("int"),
                "is_last": F.isnull(F.lead("month").over(eoi_window)),
            }
        )
        .withColumn(
            "span",
            F.sum("starts").over(eoi_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("eoi_id", "span", *_SPAN_COLUMNS)
        .agg(
            month_number_to_date(F.min("month")).alias("first_period"),
            month_number_to_date(F.max("month")).alias("last_period"),
            F.count("*").cast("int").alias("month_count"),
            F.bool_or("is_last").alias("is_latest"),
        )
        .select(
            "eoi_id",
            "first_period",
            "last_period",
            "month_count",
            *_SPAN_COLUMNS,
            "is_latest",
        )
    )


def compute_pool_flows(records: DataFrame) -> DataFrame:
    """Compute the monthly size, entries and exits of each state's pool of waiting EOIs.

    Each waiting EOI is exploded into its own month and the next. A single aggregation then determines whether
    it is in the pool in the current and previous month, which avoids a sort.
    """
    latest_period = get_available_months(records).select(F.max("period")).scalar()
    waiting = filter_valid_months(records).filter(F.col("eoi_status") == SUBMITTED)
    exploded = waiting.withColumn("month", month_number("as_at_month")).withColumn(
        "later", F.explode(F.lit([0, 1]))
    )
    membership = exploded.groupBy(
        "nominated_state", "eoi_id", F.expr("month + later").alias("month")
    ).agg(
        F.expr("bool_or(later = 0)").alias("is_in"),
        F.expr("bool_or(later = 1)").alias("was_in"),
    )
    flows = membership.groupBy("nominated_state", "month").agg(
        F.count_if("is_in").alias("pool_size"),
        F.count_if(~F.col("was_in")).alias("entered"),
        F.count_if(~F.col("is_in")).alias("exited"),
    )
    dated_flows = flows.select(
        "nominated_state",
        month_number_to_date("month").alias("period"),
        "pool_size",
        "entered",
        "exited",
    )
    return dated_flows.filter(F.col("period") <= latest_period)


def build_cohort_funnel(records: DataFrame) -> DataFrame:
    """Count invitations and subsequent lodgements per visa type and cohort (the month an EOI first appeared)."""

    def month_if_status(status: str):
        return F.when(F.col("eoi_status") == status, F.col("month"))

    milestones = (
        get_monthly_snapshots(records, "visa_type", "eoi_status")
        .groupBy("eoi_id")
        .agg(
            F.min("month").alias("entered"),
            F.min_by("visa_type", "month").alias("visa_type"),
            F.min(month_if_status(INVITED)).alias("invited"),
            F.max(month_if_status(LODGED)).alias("lodged"),
        )
    )
    return milestones.groupBy(
        month_number_to_date("entered").alias("cohort"), "visa_type"
    ).agg(
        F.count("*").alias("eoi_count"),
        F.count("invited").alias("invited_count"),
        F.expr("count_if(lodged > invited)").alias("lodged_count"),
        F.expr("avg(invited - entered)").alias("mean_months_to_invite"),
    )

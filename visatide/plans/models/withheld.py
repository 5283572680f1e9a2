"""Estimate the small counts that the dashboard suppresses, to give more precise totals than bounds alone.

Log counts are assumed to follow a logistic distribution, whose censored moments have closed forms.
One location and scale estimate comes from the cell's peer group and another from its own published counts in
adjacent months. The two are weighted by precision, and the result is the median of the distribution truncated
at the suppression threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.functions.months import month_number
from visatide.operators.joins import null_safe_join, salt_by_hash, with_group_totals
from visatide.operators.latest import get_latest_per_key
from visatide.plans.eoi.records import CELL_DIMENSIONS, EXPORT_DIMENSIONS
from visatide.plans.extracts.lines import (
    DOWNLOAD_ORDER,
    GREATEST_WITHHELD,
    LEAST_WITHHELD,
)
from visatide.workspace import settle

_PEER_GROUP_KEYS = ("occupation", "visa_type", "eoi_status")
_SUPPRESSION_THRESHOLD = GREATEST_WITHHELD + 0.5

# Pseudo-observations at the global mean added to each peer group, to stabilise estimates for small groups.
_PRIOR_CELLS = 10
_MIN_SCALE = 0.02


def estimate_suppressed_counts(lines: DataFrame) -> DataFrame:
    """Estimate the count for each cell and month whose latest value in the accepted ``lines`` is suppressed."""
    cells = settle(_build_cell_features(lines))
    global_stats = cells.selectExpr(
        "(count_if(suppressed) + 1) / (count(*) + 2) AS withheld_share",
        "coalesce(avg(greatest(excess, 0)) FILTER (WHERE NOT suppressed), 1D) AS excess",
        "avg(abs(excess - nearby)) AS monthly_change",
    ).first()

    def smoothed_mean(total: Column, count: Column, prior_mean: float) -> Column:
        return (F.zeroifnull(total) + _PRIOR_CELLS * prior_mean) / (
            count + _PRIOR_CELLS
        )

    suppressed_cells = with_group_totals(
        cells,
        _PEER_GROUP_KEYS,
        salt_by_hash("as_at_month", "points"),
        similar_cells=F.count("*") - 1,
        share=smoothed_mean(
            F.count_if("suppressed"), F.count("*"), global_stats["withheld_share"]
        ),
        mean_excess=smoothed_mean(
            F.sum("excess"), F.count("excess"), global_stats["excess"]
        ),
    ).filter("suppressed")

    suppressed_share = F.col("share")
    group_scale = F.greatest(
        F.col("mean_excess") * (1 - suppressed_share) / -F.log(suppressed_share),
        F.lit(_MIN_SCALE),
    )
    # Adjacent months get zero weight unless month-to-month variation can be estimated from published counts.
    monthly_change = global_stats["monthly_change"]
    month_precision = (
        0.0
        if monthly_change is None
        else max(monthly_change / (2 * math.log(2)), _MIN_SCALE) ** -2
    )
    weighted_cells = suppressed_cells.withColumns(
        {
            "group_location": -group_scale
            * F.log(suppressed_share / (1 - suppressed_share)),
            "group_precision": F.pow(group_scale, -2),
            "own_precision": F.when(F.isnotnull("nearby"), month_precision).otherwise(
                0.0
            ),
        }
    )
    precision = F.col("group_precision") + F.col("own_precision")
    location = (
        F.expr("group_precision * group_location + own_precision * zeroifnull(nearby)")
        / precision
    )
    estimate = _SUPPRESSION_THRESHOLD * F.exp(
        _truncated_logistic_median(location, F.pow(precision, -0.5))
    )
    return weighted_cells.select(
        *EXPORT_DIMENSIONS,
        "extract_id",
        F.least(
            F.greatest(estimate, F.lit(LEAST_WITHHELD)), F.lit(GREATEST_WITHHELD)
        ).alias("estimated_count"),
        "similar_cells",
        "published_neighbours",
    )


def backtest(lines: DataFrame) -> DataFrame:
    """Mask the small counts in the accepted ``lines``, estimate them, and summarise the errors by ``true_count``."""
    is_small = F.col("eoi_count").between(LEAST_WITHHELD, GREATEST_WITHHELD)
    observed = settle(
        get_latest_per_key(
            lines.filter("eoi_count > 0"),
            EXPORT_DIMENSIONS,
            [*DOWNLOAD_ORDER, "line_no"],
        )
    )
    masked = observed.withColumns(
        {"suppressed": is_small, "eoi_count": F.when(~is_small, F.col("eoi_count"))}
    )
    ground_truth = observed.filter(is_small).select(
        *EXPORT_DIMENSIONS, F.col("eoi_count").alias("true_count")
    )
    return (
        null_safe_join(
            estimate_suppressed_counts(masked), ground_truth, EXPORT_DIMENSIONS
        )
        .groupBy("true_count")
        .agg(
            F.count("*").alias("cell_count"),
            F.avg("estimated_count").alias("mean_estimate"),
            F.avg(F.abs(F.col("estimated_count") - F.col("true_count"))).alias(
                "mean_error"
            ),
        )
        .withColumn(
            "midpoint_error",
            F.abs(F.col("true_count") - (LEAST_WITHHELD + GREATEST_WITHHELD) / 2),
        )
    )


def _build_cell_features(lines: DataFrame) -> DataFrame:
    """Compute the log ``excess`` over the threshold per cell and month, and its adjacent-month mean (``nearby``)."""
    order_columns = [*DOWNLOAD_ORDER, "line_no"]
    valid_lines = lines.filter("suppressed OR eoi_count > 0").select(
        *EXPORT_DIMENSIONS, *order_columns, "eoi_count", "suppressed"
    )
    cell_window = Window.partitionBy(*CELL_DIMENSIONS).orderBy("month")

    def get_adjacent_excess(offset: int) -> Column:
        is_adjacent = (
            F.lead("month", offset).over(cell_window) == F.col("month") + offset
        )
        return F.when(is_adjacent, F.lead("excess", offset).over(cell_window))

    return (
        get_latest_per_key(valid_lines, EXPORT_DIMENSIONS, order_columns)
        .withColumns(
            {
                "month": month_number("as_at_month"),
                "excess": F.log(F.col("eoi_count") / _SUPPRESSION_THRESHOLD),
            }
        )
        .withColumns(
            {"before": get_adjacent_excess(-1), "after": get_adjacent_excess(1)}
        )
        .selectExpr(
            *EXPORT_DIMENSIONS,
            "extract_id",
            "suppressed",
            "excess",
            "coalesce((before + after) / 2, before, after) AS nearby",
            "int(before IS NOT NULL) + int(after IS NOT NULL) AS published_neighbours",
        )
    )


def _truncated_logistic_median(location: Column, scale: Column) -> Column:
    """Solve F(x) = F(0) / 2 for the logistic CDF F, in a form that cannot overflow for a positive location."""
    return -scale * F.log(2 + F.exp(-location / scale))

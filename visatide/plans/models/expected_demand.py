"""Estimate the latest month's expected demand from the historical distribution by state and occupation group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.months import month_number
from visatide.functions.text import is_non_empty
from visatide.operators.raking import rake
from visatide.plans.eoi.records import filter_valid_months

_MARGIN_COLUMNS = ("nominated_state", "occupation_group")


def estimate_expected_demand(records: DataFrame, iterations: int) -> DataFrame:
    """Rake each cell's all-time EOI count to the latest month's state and occupation group marginal totals."""
    has_margins = is_non_empty("nominated_state") & is_non_empty("occupation_group")
    valid_records = (
        filter_valid_months(records)
        .filter(has_margins)
        .withColumn("month", month_number("as_at_month"))
    )
    cells = (
        valid_records.groupBy(*_MARGIN_COLUMNS, "eoi_id")
        .agg(F.max("month").alias("last_month"))
        .withColumn(
            "is_current",
            F.col("last_month") == valid_records.select(F.max("month")).scalar(),
        )
        .groupBy(*_MARGIN_COLUMNS)
        .agg(F.count_if("is_current").alias("observed"), F.count("*").alias("expected"))
    )
    return rake(cells, _MARGIN_COLUMNS, "observed", "expected", iterations)

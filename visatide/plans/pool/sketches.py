"""Monthly HyperLogLog sketches for approximate distinct EOI counts over any range of months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.months import month_number_to_date, month_number
from visatide.plans.eoi.records import filter_valid_months

# 2^13 HyperLogLog registers: at most 8 KB per sketch, and a standard error of about 1.2%.
_PRECISION_BITS = 13


def build_monthly_sketches(records: DataFrame) -> DataFrame:
    """Build a mergeable ``sketch`` of EOI IDs for each occupation group and month (``period``)."""
    sketches = (
        filter_valid_months(records)
        .groupBy(month_number("as_at_month").alias("month"), "occupation_group")
        .agg(F.hll_sketch_agg("eoi_id", _PRECISION_BITS).alias("sketch"))
    )
    return sketches.select(
        "occupation_group", month_number_to_date("month").alias("period"), "sketch"
    )


def estimate_pool_size_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct EOIs per occupation group from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches.filter(F.col("period").between(start_date, end_date))
        .groupBy("occupation_group")
        .agg(_estimate_distinct_eois())
    )


def estimate_pool_size_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate distinct EOIs per occupation group by calendar year and across all years (null ``pool_year``)."""
    grouping_sets = [["occupation_group", "pool_year"], ["occupation_group"]]
    return (
        sketches.withColumn("pool_year", F.year("period"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(_estimate_distinct_eois())
    )


def _estimate_distinct_eois() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_eois")

"""Compare EOIs waiting in the latest month with employment and nomination allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.text import is_non_empty
from visatide.operators.latest import get_latest_per_key
from visatide.plans.employment.figures import aggregate_current_employment
from visatide.plans.eoi.periods import filter_latest_month
from visatide.plans.eoi.records import SUBMITTED
from visatide.plans.quotas.allocations import FETCH_ORDER, SUBCLASSES


def compare_with_employment(records: DataFrame, employment: DataFrame) -> DataFrame:
    """Return waiting EOIs per thousand employed for each state and occupation group in either input."""
    keys = ["state", "occupation_group"]
    has_join_keys = is_non_empty("state") & is_non_empty("occupation_group")
    demand = _count_waiting(_get_waiting_eois(records).filter(has_join_keys), keys)
    supply = (
        aggregate_current_employment(employment)
        .withColumnRenamed("state_name", "state")
        .filter(has_join_keys)
    )
    joined = demand.join(supply, keys, "full").fillna({"waiting_eois": 0})
    return joined.withColumn(
        "eois_per_thousand", F.try_divide(F.col("waiting_eois") * 1000, "employed")
    )


def compare_with_allocations(records: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return waiting EOIs per nomination place, using the latest allocation for each state and subclass."""
    keys = ["state", "subclass"]
    by_subclass = _get_waiting_eois(records).withColumn(
        "subclass", F.explode(F.lit(list(SUBCLASSES)))
    )
    demand = _count_waiting(
        by_subclass.filter(F.contains("visa_type", "subclass")), keys
    )
    supply = get_latest_per_key(allocations, keys, FETCH_ORDER).select(*keys, "places")
    joined = supply.join(demand, keys, "left").fillna({"waiting_eois": 0})
    return joined.withColumn("eois_per_place", F.try_divide("waiting_eois", "places"))


def _get_waiting_eois(records: DataFrame) -> DataFrame:
    waiting = filter_latest_month(records).filter(F.col("eoi_status") == SUBMITTED)
    return waiting.withColumnRenamed("nominated_state", "state")


def _count_waiting(waiting: DataFrame, keys: list[str]) -> DataFrame:
    return waiting.groupBy(*keys).agg(F.count_distinct("eoi_id").alias("waiting_eois"))

"""Available snapshot months. ``MM/YYYY`` has at most 120,000 values, so they are always safe to collect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import size_or_zero
from visatide.functions.months import month_number_to_date, month_number
from visatide.plans.eoi.records import CELL_DIMENSIONS, Selection, filter_valid_months


def get_available_months(records: DataFrame) -> DataFrame:
    """Return the distinct valid ``as_at_month`` values with their ``period``, the first day of the month."""
    return (
        filter_valid_months(records)
        .select("as_at_month")
        .distinct()
        .withColumn("period", month_number_to_date(month_number("as_at_month")))
    )


def month_list(records: DataFrame) -> list[str]:
    """Collect the valid months to the driver, newest first."""
    months = [
        row[0] for row in get_available_months(records).select("as_at_month").collect()
    ]
    return sorted(months, key=lambda month: month.split("/")[::-1], reverse=True)


def rank_latest_months(records: DataFrame, count: int) -> DataFrame:
    """Rank the latest ``count`` months, with the most recent at rank 1."""
    latest_df = get_available_months(records).orderBy(F.desc("period")).limit(count)
    ranked_df = latest_df.select(
        F.posexplode(
            F.sort_array(F.collect_list(F.struct("period", "as_at_month")), asc=False)
        )
    )
    return ranked_df.select(
        (F.col("pos") + 1).alias("month_rank"), "col.as_at_month", "col.period"
    )


def filter_latest_month(records: DataFrame) -> DataFrame:
    """Filter to the latest valid month. The predicate on the month string is pushed down to the scan."""
    latest_month = (
        get_available_months(records).select(F.max_by("as_at_month", "period")).scalar()
    )
    return records.filter(F.col("as_at_month") == latest_month)


def check_requested_months(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Flag whether each requested month is available. A request with no months defaults to all available months."""
    available_months = (
        get_available_months(records).select(F.collect_list("as_at_month")).scalar()
    )
    explicit_months = F.array_distinct(F.array_compact("as_at_months"))
    requested_months = F.when(
        size_or_zero("as_at_months") == 0, F.col("on_hand")
    ).otherwise(explicit_months)
    return (
        requests.withColumn("on_hand", available_months)
        .select("request_id", F.explode_outer(requested_months).alias("as_at_month"))
        .dropna()
        .withColumn("found", F.array_contains(available_months, F.col("as_at_month")))
    )


def count_export_rows(records: DataFrame, selection: Selection) -> DataFrame:
    """Count the rows that an export of the selection would contain for each available month."""
    selected_cell = F.when(selection.condition(), F.struct(*CELL_DIMENSIONS))
    counts_df = (
        filter_valid_months(records)
        .groupBy("as_at_month")
        .agg(F.count_distinct(selected_cell).alias("cube_rows"))
    )
    return counts_df.withColumn("skipped", F.col("cube_rows") == 0)

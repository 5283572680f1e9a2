"""Monthly EOI pool metrics: status counts, points cut-offs, queue positions and top occupations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.functions.months import month_number_to_date, month_number
from visatide.functions.text import is_non_empty
from visatide.operators.joins import SALT_COLUMN, null_safe_join, salt_by_id
from visatide.operators.sizing import (
    RANGE_COLUMN,
    repartition_by_key_range,
    is_in_groups,
    measure_groups,
)
from visatide.plans.eoi.cube import count_eois
from visatide.plans.eoi.records import (
    CLOSED,
    HOLD,
    INVITED,
    LODGED,
    SUBMITTED,
    filter_valid_months,
    get_monthly_snapshots,
    parse_points,
)
from visatide.workspace import settle

_STATUS_COLUMNS = {
    "submitted": SUBMITTED,
    "invited": INVITED,
    "lodged": LODGED,
    "on_hold": HOLD,
    "closed": CLOSED,
}
_PROFILE_KEYS = ("occupation", "points", "nominated_state")
_QUEUE_KEYS = ("month", "visa_type", "occupation")


def build_status_crosstab(records: DataFrame) -> DataFrame:
    """Count EOIs per month and visa type, with one column per status."""
    snapshots = get_monthly_snapshots(records, "visa_type", "eoi_status").withColumn(
        "status", F.upper("eoi_status")
    )
    counts = snapshots.groupBy("month", "visa_type").agg(
        *(
            F.count_if(F.col("status") == status).alias(name)
            for name, status in _STATUS_COLUMNS.items()
        ),
        F.count("*").alias("total"),
    )
    other_count = F.col("total") - sum(map(F.col, _STATUS_COLUMNS))
    crosstab = counts.withColumns(
        {"period": month_number_to_date("month"), "other": other_count}
    )
    return crosstab.select("period", "visa_type", *_STATUS_COLUMNS, "other", "total")


def compute_points_cutoffs(records: DataFrame) -> DataFrame:
    """Compute the min, median and max points of invited EOIs.

    Spark's exact median keeps one counter per distinct value, so its state is bounded by the 1,000 possible scores.
    """
    invited = _get_scored_snapshots(records, INVITED, "visa_type", "occupation_group")
    return invited.groupBy(
        month_number_to_date("month").alias("period"), "visa_type", "occupation_group"
    ).agg(
        F.count("*").alias("invited_count"),
        F.min("points").alias("min_points"),
        F.median("points").alias("median_points"),
        F.max("points").alias("max_points"),
    )


def compute_queue_positions(records: DataFrame) -> DataFrame:
    """For each waiting EOI, count others with higher or equal points for the same month, visa type and occupation.

    Non-skewed queues are each ranked in a single task, so their rows are shuffled once. Months of the same year
    share a partition because an EOI's rows are similar and compress well together. Skewed queues are never sorted
    or held in a single task.
    """
    year = F.floor(F.col("month") / 12)
    monthly = filter_valid_months(records).withColumn(
        "month", month_number("as_at_month")
    )
    year_sizes, skewed_groups = measure_groups(
        monthly.withColumn("year", year), "year", *_QUEUE_KEYS
    )
    is_skewed = is_in_groups(skewed_groups, "year", *_QUEUE_KEYS)

    snapshots = _get_scored_snapshots(records, SUBMITTED, "visa_type", "occupation")
    # Materialize only if there are skewed queues; otherwise the plan reads the snapshots just once.
    waiting = (settle(snapshots) if skewed_groups else snapshots).withColumn(
        "year", year
    )
    non_skewed = repartition_by_key_range(
        waiting.filter(~is_skewed), "year", "visa_type", "occupation", sizes=year_sizes
    )
    # Put the hash first so the sort rarely needs to compare strings.
    ranked = _with_queue_ranks(
        non_skewed, F.lit(1), F.xxhash64(*_QUEUE_KEYS), RANGE_COLUMN, *_QUEUE_KEYS
    ).drop(RANGE_COLUMN)

    return ranked.unionByName(
        _with_queue_ranks_by_histogram(waiting.filter(is_skewed))
    ).select(
        "eoi_id",
        month_number_to_date("month").alias("period"),
        "visa_type",
        "occupation",
        "points",
        "ahead",
        "tied",
        "queue_size",
    )


def top_occupations(records: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` occupations by EOI count per month and state, breaking ties by ascending name."""
    valid_records = filter_valid_months(records).filter(
        is_non_empty("nominated_state") & is_non_empty("occupation")
    )
    rank_window = Window.partitionBy("as_at_month", "nominated_state").orderBy(
        F.desc("eoi_count"), "occupation"
    )
    return (
        count_eois(valid_records, ["as_at_month", "nominated_state", "occupation"])
        .withColumn("occupation_rank", F.row_number().over(rank_window))
        .filter(F.col("occupation_rank") <= top_n)
        .withColumn("period", month_number_to_date(month_number("as_at_month")))
        .select(
            "period", "nominated_state", "occupation_rank", "occupation", "eoi_count"
        )
    )


def find_frequent_profiles(records: DataFrame, min_share: float) -> DataFrame:
    """Find the combinations of occupation, points and state that account for more than ``min_share`` of all rows.

    Partial aggregation already keeps the shuffle small, so the counts are exact rather than approximated.
    """
    total_rows = records.select(F.count("*")).scalar()
    counts = records.groupBy(*_PROFILE_KEYS).agg(F.count("*").alias("approx_rows"))
    return counts.filter(F.col("approx_rows") > total_rows * min_share)


def _with_queue_ranks(
    df: DataFrame, weight: Column, *partition_cols: Column | str
) -> DataFrame:
    """Add ``ahead``, ``tied`` and ``queue_size``, where ``weight`` is the number of EOIs each row represents."""
    queue_window = Window.partitionBy(*partition_cols).orderBy(F.desc("points"))
    ahead_count = F.sum(weight).over(
        queue_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    equal_count = F.sum(weight).over(
        queue_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    queue_size = F.sum(weight).over(
        queue_window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {
            "ahead": F.zeroifnull(ahead_count),
            "tied": equal_count - 1,
            "queue_size": queue_size,
        }
    )


def _with_queue_ranks_by_histogram(waiting: DataFrame) -> DataFrame:
    """Compute ranks on a points histogram and join them back, salting the join to spread each queue across tasks."""
    salted = waiting.withColumn(SALT_COLUMN, salt_by_id("eoi_id"))
    histogram = salted.groupBy(*_QUEUE_KEYS, "points", SALT_COLUMN).count()
    ranks = _with_queue_ranks(histogram, F.col("count"), *_QUEUE_KEYS).drop("count")
    return null_safe_join(salted, ranks, [*_QUEUE_KEYS, "points", SALT_COLUMN]).drop(
        SALT_COLUMN
    )


def _get_scored_snapshots(records: DataFrame, status: str, *columns: str) -> DataFrame:
    snapshots = get_monthly_snapshots(records, "eoi_status", "points", *columns).filter(
        F.col("eoi_status") == status
    )
    return (
        snapshots.withColumn("points", parse_points())
        .filter(F.isnotnull("points"))
        .drop("eoi_status")
    )

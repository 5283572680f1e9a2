"""Distinct EOI counts by dimension. Values are grouped as stored; nulls and empty strings form their own groups."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.operators.sizing import (
    RANGE_COLUMN,
    repartition_by_key_range,
    is_in_groups,
    measure_groups,
    aggregate_per_group,
)
from visatide.plans.eoi.records import (
    CELL_DIMENSIONS,
    DIMENSIONS,
    Selection,
    filter_valid_months,
)

log = logging.getLogger(__name__)

REQUIRED_DIMENSIONS = ("as_at_month", "visa_type", "eoi_status")
OPTIONAL_DIMENSIONS = ("occupation", "points", "nominated_state")

# All Y/N combinations of the optional dimensions, finest grain first.
_GROUPING_LEVELS = [
    "".join(flags) for flags in product("YN", repeat=len(OPTIONAL_DIMENSIONS))
]
_EOI_MONTH_KEYS = ("eoi_id", "as_at_month", RANGE_COLUMN)


def count_eois(
    records: DataFrame, dimensions: Sequence[str], **measures: Column
) -> DataFrame:
    """Count distinct EOIs and compute any additional ``measures``, grouped by ``dimensions``.

    Few records share both group and EOI, so map-side deduplication would hold nearly all of a task's input in memory.
    Records are repartitioned first instead. Each task then sorts its groups once and dense-ranks their EOIs, which uses
    much less memory than a hash-based distinct count. Skewed groups are split across tasks by EOI.
    """
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]

    def aggregate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            *extra_aggs, F.count_distinct("eoi_id").alias("eoi_count")
        )

    def aggregate_with_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("eoi_id"))
        null_offset = F.first("eoi_id").over(window).isNull().cast("long")
        ranked_df = df.withColumn("_seen", F.dense_rank().over(window) - null_offset)
        if extra_aggs:
            return ranked_df.groupBy(*keys).agg(
                *extra_aggs, F.max("_seen").alias("eoi_count")
            )
        flagged_df = ranked_df.withColumn(
            "_is_last", F.lead(F.lit(False), default=True).over(window)
        )
        return flagged_df.filter("_is_last").select(
            *keys, F.col("_seen").alias("eoi_count")
        )

    return aggregate_per_group(
        records, dimensions, "eoi_id", aggregate, aggregate_with_window
    )


def get_visible_dimensions(
    show_occupation: bool, show_points: bool, show_state: bool
) -> list[str]:
    """Return the required dimensions plus the optional ones enabled by the display flags."""
    flags = (show_occupation, show_points, show_state)
    return [
        *REQUIRED_DIMENSIONS,
        *(name for name, is_visible in zip(OPTIONAL_DIMENSIONS, flags) if is_visible),
    ]


def resolve_dimensions(identifiers: Sequence[int | str]) -> list[str]:
    """Resolve dimensions by index, column name or title (``Visa Type``), logging and skipping unknown ones."""
    lookup = dict(enumerate(DIMENSIONS)) | {name: name for name in DIMENSIONS}
    resolved = {
        item: lookup.get(_to_column_name(item) if isinstance(item, str) else item)
        for item in identifiers
    }
    if missing := [item for item, name in resolved.items() if name is None]:
        log.warning("Skipping dimensions that do not exist: %s", missing)
    return list(dict.fromkeys(name for name in resolved.values() if name))


def compute_subtotals(records: DataFrame) -> DataFrame:
    """Count distinct EOIs per month for every grouping level of the optional dimensions.

    Distinct counts are not additive, but that only matters for the few EOIs that a correction puts into multiple
    cube cells in a month. Those keep their ID at every level, and the rest are pre-aggregated and summed.
    Each partition covers few months and holds all records of its EOIs in those months, so it computes partial counts
    for every level locally, and the partial counts can be summed across partitions.
    """
    has_multiple_cells = F.count("*").over(Window.partitionBy(*_EOI_MONTH_KEYS)) > 1
    cells_df = _deduplicate_eoi_cells(records).withColumn(
        "kept_id", F.when(has_multiple_cells, F.col("eoi_id"))
    )
    has_id = F.isnotnull("kept_id")
    group_keys = ["as_at_month", "shown", *OPTIONAL_DIMENSIONS]
    expanded_df = _expand_grouping_levels(
        cells_df.withColumn("shown", F.lit(_GROUPING_LEVELS[0])), has_id
    )
    partial_counts_df = _expand_grouping_levels(
        expanded_df.groupBy(RANGE_COLUMN, *group_keys, "kept_id").count(), ~has_id
    )
    return partial_counts_df.groupBy(*group_keys).agg(
        F.sum(F.when(has_id, 1).otherwise(F.col("count"))).alias("eoi_count")
    )


def list_field_values(
    records: DataFrame, selection: Selection, fields: Sequence[str] = CELL_DIMENSIONS
) -> DataFrame:
    """List each field value with its EOI count under the selection and its state: selected, possible or excluded."""
    predicates = selection.tests()
    projected_df = records.select(
        F.when(selection.condition(), F.col("eoi_id")).alias("selected_eoi"), *fields
    )
    counts_df = (
        projected_df.distinct()
        .unpivot("selected_eoi", list(fields), "field_name", "field_value")
        .filter(F.isnotnull("field_value"))
        .groupBy("field_name", "field_value")
        .agg(F.count_distinct("selected_eoi").alias("eoi_count"))
    )
    predicate_columns = {
        name: F.when(F.col("field_name") == name, F.col("field_value"))
        for name in predicates
    }
    selection_state = (
        F.when(F.coalesce(*predicates.values(), F.lit(False)), "selected")
        .when(F.col("eoi_count") > 0, "possible")
        .otherwise("excluded")
    )
    return counts_df.withColumns(predicate_columns).select(
        *counts_df.columns, selection_state.alias("selection_state")
    )


def _deduplicate_eoi_cells(records: DataFrame) -> DataFrame:
    """Return the distinct cube cells per EOI and month, in partitions small enough to expand to all grouping levels.

    Skewed (month, EOI) keys are deduplicated before repartitioning so that they do not overload a single task.
    """
    keys = ["as_at_month", "eoi_id"]
    valid_df = filter_valid_months(records).select(*keys, *OPTIONAL_DIMENSIONS)
    month_counts, skewed_groups = measure_groups(valid_df, *keys)
    is_skewed = is_in_groups(skewed_groups, *keys)
    reduced_df = valid_df.filter(~is_skewed).unionByName(
        valid_df.filter(is_skewed).distinct()
    )
    partitioned_df = repartition_by_key_range(
        reduced_df,
        *keys,
        sizes={
            month: count * len(_GROUPING_LEVELS)
            for month, count in month_counts.items()
        },
    )
    window = Window.partitionBy(*_EOI_MONTH_KEYS).orderBy(*OPTIONAL_DIMENSIONS)
    flagged_df = partitioned_df.withColumn(
        "_is_first", F.row_number().over(window) == F.rank().over(window)
    )
    return flagged_df.filter("_is_first").drop("_is_first")


def _expand_grouping_levels(cells_df: DataFrame, condition: Column) -> DataFrame:
    """Explode rows matching ``condition`` to every grouping level, nulling hidden dimensions. Other rows are unchanged.

    Unlike grouping sets, this lets Spark reuse the existing partitioning, which avoids a shuffle.
    """
    expanded_df = cells_df.withColumn(
        "shown",
        F.explode(
            F.when(condition, F.lit(_GROUPING_LEVELS)).otherwise(F.array("shown"))
        ),
    )
    masked_columns = {
        name: F.when(F.substring("shown", pos, 1) == "Y", F.col(name))
        for pos, name in enumerate(OPTIONAL_DIMENSIONS, 1)
    }
    return expanded_df.withColumns(masked_columns)


def _to_column_name(title: str) -> str:
    return title.strip().lower().replace(" ", "_")

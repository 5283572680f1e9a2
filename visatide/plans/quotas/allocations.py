"""Parse state nomination allocations, track their changes and reconcile their totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import (
    evaluate_once,
    deduplicate_by_key,
    find_first,
    index_of,
)
from visatide.functions.text import parse_formatted_int
from visatide.operators.ordered import OrderedGroups
from visatide.plans.quotas.tables import state_tables
from visatide.workspace import settle

SUBCLASSES = ("190", "491")
FETCH_ORDER = ("fetched_at", "page_id")

_STATE_COLUMN = "State"
_TOTAL_ROW_LABEL = "Total"


def extract_allocations(pages: DataFrame) -> DataFrame:
    """Return parseable ``places`` values per page, state and subclass, using each state's first row on the page."""
    return (
        _extract_subclass_columns(pages)
        .withColumn("line", F.explode(deduplicate_by_key("lines", "state")))
        .select("line.state", "subclass", "page_id", "fetched_at", "line.places")
        .filter((F.col("state") != _TOTAL_ROW_LABEL) & F.isnotnull("places"))
    )


def find_allocation_changes(allocations: DataFrame) -> DataFrame:
    """Return the first allocation for each state and subclass, plus every subsequent change."""
    history = OrderedGroups.by_sorting(
        settle(allocations), ["state", "subclass"], FETCH_ORDER
    )
    return history.with_last_before("previous_places", F.col("places")).filter(
        "NOT previous_places <=> places"
    )


def check_totals(pages: DataFrame) -> DataFrame:
    """Reconcile the stated total against the sum of the other rows for each page and subclass."""

    def is_total(row: Column) -> Column:
        return row["state"].eqNullSafe(_TOTAL_ROW_LABEL)

    outcome = (
        F.when(F.isnull("stated_total") | (F.col("unreadable_cells") > 0), "unchecked")
        .when(F.col("stated_total") == F.col("summed_places"), "agrees")
        .otherwise("differs")
    )
    return (
        _extract_subclass_columns(pages)
        .withColumn("others", F.filter("lines", lambda row: ~is_total(row))["places"])
        .select(
            "page_id",
            "subclass",
            find_first("lines", is_total)["places"].alias("stated_total"),
            F.expr(
                "aggregate(array_compact(others), 0L, (total, places) -> total + places)"
            ).alias("summed_places"),
            F.array_size(F.filter("others", F.isnull))
            .cast("long")
            .alias("unreadable_cells"),
        )
        .withColumn("outcome", outcome)
    )


def _extract_subclass_columns(pages: DataFrame) -> DataFrame:
    """Return one row per page and subclass column, with the table rows in ``lines`` as ``struct(state, places)``."""

    def parse_row(row: Column) -> Column:
        places = parse_formatted_int(F.get(row, "places_idx"))
        return F.struct(F.get(row, "state_idx").alias("state"), places.alias("places"))

    return (
        state_tables(pages)
        .filter(F.array_size("body") > 0)
        .withColumn("state_idx", index_of("names", _STATE_COLUMN))
        .withColumn("subclass", F.explode(F.lit(list(SUBCLASSES))))
        .withColumn(
            "places_idx",
            evaluate_once(
                index_of("names", F.format_string("Subclass %s places", "subclass"))
            ),
        )
        .filter(F.isnotnull("places_idx"))
        .select(
            "page_id",
            "fetched_at",
            "subclass",
            evaluate_once(F.transform("body", parse_row)).alias("lines"),
        )
    )

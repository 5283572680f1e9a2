"""Build each session's export plan: its four selection fields, results table and download URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import bind, find_first
from visatide.functions.json_values import has_value, member, with_json_document
from visatide.functions.text import contains_any, empty_to_null
from visatide.plans.dashboard.replies import extract_item_names, extract_objects

# Field names drift between dashboard versions, so fields are matched by substring.
FIELD_KEYWORDS = {
    "occupation_field": ("occupation",),
    "point_field": ("point", "partner skills score"),
    "state_field": ("state",),
    "visa_field": ("visa", "subclass"),
}


def build_export_plans(replies: DataFrame, base_url: str) -> DataFrame:
    """Build each session's export plan from its latest valid reply of each kind. Unresolved values are null.

    Values are extracted from each reply before the shuffle, so only a few short strings per session are shuffled.
    """
    values_by_kind = {
        "field_list": bind(extract_item_names("qFieldList"), _resolve_selection_fields),
        "object_list": bind(extract_objects(), _find_results_table_id),
        "export_link": _build_download_url(base_url),
    }
    body_to_parse = F.when(F.col("kind").isin(*values_by_kind), F.col("body"))

    def get_latest_value(kind: str, value: Column) -> Column:
        is_valid = (F.col("kind") == kind) & has_value("document", "result")
        return F.max(
            F.when(is_valid, F.struct("received_at", "reply_id", value.alias("answer")))
        )["answer"].alias(kind)

    return (
        with_json_document(replies, body_to_parse)
        .groupBy("session_id")
        .agg(*(get_latest_value(kind, value) for kind, value in values_by_kind.items()))
        .selectExpr(
            "session_id",
            "field_list.*",
            "object_list AS object_id",
            "export_link AS download_url",
        )
    )


def filter_incomplete_plans(plans: DataFrame) -> DataFrame:
    """Return the plans that are missing a table object id or download URL."""
    return plans.filter("object_id IS NULL OR download_url IS NULL")


def _resolve_selection_fields(names: Column) -> Column:
    def find_matching_name(keywords: tuple[str, ...]) -> Column:
        return find_first(names, lambda name: contains_any(name, keywords))

    return F.struct(
        *(
            find_matching_name(keywords).alias(field)
            for field, keywords in FIELD_KEYWORDS.items()
        )
    )


def _find_results_table_id(objects: Column) -> Column:
    def is_results_table(item: Column) -> Column:
        return contains_any(item["object_type"], ["table"]) | contains_any(
            item["title"], ["table", "result"]
        )

    return F.coalesce(
        find_first(objects, is_results_table)["object_id"],
        F.get(objects, 0)["object_id"],
    )


def _build_download_url(base_url: str) -> Column:
    url = empty_to_null(member("document", "result.qUrl"))
    return F.when(url.startswith("/"), F.concat(F.lit(base_url), url)).otherwise(url)

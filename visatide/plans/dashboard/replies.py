"""Parse and flatten dashboard replies by kind.

Truncated replies and error replies produce no rows, except in ``extract_cube_sizes``, which reports them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import index_of
from visatide.functions.json_values import has_value, member, with_json_document
from visatide.functions.text import contains_any

# The titles of the exported dimensions and their positions in the dashboard's results table.
EXPECTED_DIMENSIONS = {
    "As At Month": 0,
    "Visa Type": 2,
    "Occupation": 4,
    "EOI Status": 5,
    "Points": 6,
    "Nominated State": 12,
}

# Name substrings that identify variables used to toggle dimensions.
SWITCH_KEYWORDS = ("occ", "point", "state", "show", "tog")

_CUBE_JSON_PATH = "result.qProp.qHyperCubeDef"
_CUBE_ENTRIES_SCHEMA = """array<struct<
    qDef: struct<qFieldLabels: array<string>, qFieldDefs: array<string>, qLabel: string>,
    qFallbackTitle: string,
    qCalcCondition: struct<qCond: struct<qv: string>>>>"""
_OBJECTS_SCHEMA = """array<struct<
    qInfo: struct<qId: string>,
    qMeta: struct<title: string>,
    qData: struct<visualization: string>>>"""


def parse_replies(replies: DataFrame, kind: str) -> DataFrame:
    """Filter replies by ``kind`` and add the parsed ``document``, which is null unless the body is a JSON object."""
    return with_json_document(replies.filter(F.col("kind") == kind), F.col("body"))


def extract_objects() -> Column:
    """Extract an array of ``struct(object_id, title, object_type)`` from the ``document`` of an object list."""

    def flatten_object(item: Column) -> Column:
        return F.struct(
            item["qInfo"]["qId"].alias("object_id"),
            F.coalesce(item["qMeta"]["title"], F.lit("")).alias("title"),
            F.coalesce(item["qData"]["visualization"], F.lit("")).alias("object_type"),
        )

    return F.transform(
        member("document", "result.qAppObjectList.qItems", _OBJECTS_SCHEMA),
        flatten_object,
    )


def extract_item_names(list_path: str) -> Column:
    """Extract the item names from the ``document`` of a field list or variable list."""
    return member(
        "document", f"result.{list_path}.qItems", "array<struct<qName: string>>"
    )["qName"]


def extract_month_elements(replies: DataFrame) -> DataFrame:
    """Map each month text on the first page of a month list to its element number, keeping the last occurrence."""
    matrix = member(
        "document",
        "result.qLayout.qListObject.qDataPages[0].qMatrix",
        "array<array<struct<qText: string, qElemNumber: int>>>",
    )
    cell = F.get("row", 0)
    return (
        parse_replies(replies, "month_list")
        .select("reply_id", F.posexplode(matrix).alias("row_idx", "row"))
        .select(
            "reply_id",
            "row_idx",
            cell["qText"].alias("value_text"),
            cell["qElemNumber"].alias("elem_number"),
        )
        .dropna()
        .groupBy("reply_id", "value_text")
        .agg(
            F.max_by("elem_number", "row_idx").alias("elem_number"),
            F.max("row_idx").alias("row_idx"),
        )
    )


def extract_cube_entries(replies: DataFrame) -> DataFrame:
    """List the dimensions and measures of each table definition with their titles and display conditions."""
    entries_by_role = F.create_map(
        F.lit("dimension"),
        member("document", f"{_CUBE_JSON_PATH}.qDimensions", _CUBE_ENTRIES_SCHEMA),
        F.lit("measure"),
        member("document", f"{_CUBE_JSON_PATH}.qMeasures", _CUBE_ENTRIES_SCHEMA),
    )
    label = F.get("entry.qDef.qFieldLabels", 0)
    definition = F.get("entry.qDef.qFieldDefs", 0)
    dimension_title = F.coalesce(label, definition, F.lit("Unknown"))
    measure_title = F.coalesce("entry.qDef.qLabel", F.lit(""))
    return (
        parse_replies(replies, "cube_def")
        .select("reply_id", F.explode(entries_by_role).alias("role", "entries"))
        .select("reply_id", "role", F.posexplode("entries").alias("idx", "entry"))
        .select(
            "reply_id",
            "role",
            "idx",
            F.when(F.col("role") == "dimension", dimension_title)
            .otherwise(measure_title)
            .alias("title"),
            F.col("entry.qFallbackTitle").alias("fallback_title"),
            F.col("entry.qCalcCondition.qCond.qv").alias("calc_condition"),
        )
    )


def detect_dimension_drift(
    replies: DataFrame, expected: Mapping[str, int] = EXPECTED_DIMENSIONS
) -> DataFrame:
    """Report whether each ``expected`` dimension is in position, moved or missing in each table definition."""
    titles = member(
        "document",
        f"{_CUBE_JSON_PATH}.qDimensions",
        "array<struct<qFallbackTitle: string>>",
    )["qFallbackTitle"]
    expected_positions = F.map_from_arrays(
        F.lit(list(expected)), F.lit(list(expected.values()))
    )
    outcome = (
        F.when(F.col("title_at_idx") == F.col("expected_title"), "ok")
        .when(F.isnotnull("found_idx"), "moved")
        .otherwise("missing")
    )
    return (
        parse_replies(replies, "cube_def")
        .filter(has_value("document", _CUBE_JSON_PATH))
        .select("reply_id", titles.alias("titles"))
        .select(
            "*", F.explode(expected_positions).alias("expected_title", "expected_idx")
        )
        .withColumn("title_at_idx", F.get("titles", "expected_idx"))
        .withColumn("found_idx", index_of("titles", F.col("expected_title")))
        .withColumn("outcome", outcome)
        .drop("titles")
    )


def extract_cube_sizes(replies: DataFrame) -> DataFrame:
    """Extract each table's size and classify it as ready, empty, disabled, error or unreadable."""
    size_path = "result.qLayout.qHyperCube.qSize"
    has_error = F.isnotnull(member("document", "error", "variant"))
    failure = F.when(F.isnull("document"), "unreadable").when(has_error, "error")
    status = (
        F.when(F.col("row_count") != 0, "ready")
        .when(F.col("column_count") != 0, "empty")
        .otherwise("disabled")
    )

    def extract_count(field: str, data_type: str) -> Column:
        return F.when(
            F.isnull("failure"),
            F.zeroifnull(member("document", f"{size_path}.{field}", data_type)),
        )

    return (
        parse_replies(replies, "cube_size")
        .withColumn("failure", failure)
        .withColumns(
            {
                "column_count": extract_count("qcx", "int"),
                "row_count": extract_count("qcy", "long"),
            }
        )
        .select(
            "reply_id",
            "session_id",
            "column_count",
            "row_count",
            F.coalesce("failure", status).alias("outcome"),
            member("document", "error.message").alias("error_message"),
        )
    )


def build_object_catalog(replies: DataFrame) -> DataFrame:
    """Explode each object list into one row per object, with its position in the list."""
    items = parse_replies(replies, "object_list").select(
        "reply_id", F.posexplode(extract_objects()).alias("idx", "item")
    )
    return items.select("reply_id", "idx", "item.*")


def find_variables_by_keyword(
    replies: DataFrame, keywords: Sequence[str] = SWITCH_KEYWORDS
) -> DataFrame:
    """List the variables whose name contains any of the keywords, ignoring case."""
    names = F.posexplode(extract_item_names("qLayout.qVariableList")).alias(
        "idx", "variable_name"
    )
    return (
        parse_replies(replies, "variable_list")
        .select("reply_id", names)
        .filter(contains_any("variable_name", keywords))
    )

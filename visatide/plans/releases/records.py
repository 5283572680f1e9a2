"""Parse the CSV members of release archives, handling varying schemas and null markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import evaluate_once, index_of
from visatide.functions.delimited import split_record

# Strings that represent a missing value in release files.
NULL_VALUES = ("", "NA", "N/A", "NaN", "null", "NULL")

TEXT_COLUMNS = ("state_name", "zone_name", "region_name", "occupation_group")

# Data type and validation regex for each typed column; a cast alone is too lenient.
_TYPED_COLUMNS = {
    "obs_month": ("date", r"\d{4}-\d\d-\d\d"),
    "employed": ("long", r"[+-]?\d+"),
    "share": ("double", r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"),
}
RECORD_COLUMNS = (*TEXT_COLUMNS, *_TYPED_COLUMNS)

_BLOCK_COLUMNS = ("header", "records_before", "records")
_TYPE_WIDENING_ORDER = ["empty", "integer", "decimal", "text"]


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Rebalance the ``extract_record_blocks`` output before parsing to avoid skew from very large members."""
    return blocks.hint("rebalance", "archive_id", "member", "records_before")


def parse_records(blocks: DataFrame) -> DataFrame:
    """Parse ``extract_record_blocks`` output into ``record_no`` and ``RECORD_COLUMNS``, matching by header name.

    Values from unknown columns and values that fail type conversion are preserved in ``other_fields``.
    An empty block is retained as one row with a null ``record_no``.
    """
    passthrough_cols = [name for name in blocks.columns if name not in _BLOCK_COLUMNS]
    known_indices = F.transform(
        F.lit(list(RECORD_COLUMNS)), lambda name: index_of("names", name)
    )
    unknown_indices = F.array_except(
        F.transform("names", lambda _, position: position), "known"
    )
    indexed_blocks = (
        _with_header_names(blocks)
        .withColumn("known", known_indices)
        .withColumn("unknown", unknown_indices)
    )
    raw_records = _with_fields(indexed_blocks).withColumns(
        {
            f"{name}_text": normalize_missing_value(F.get("fields", F.get("known", i)))
            for i, name in enumerate(RECORD_COLUMNS)
        }
    )
    typed_records = raw_records.withColumns(
        {name: _cast_field(name, F.col(f"{name}_text")) for name in RECORD_COLUMNS}
    )
    return typed_records.select(
        *passthrough_cols,
        "record_no",
        *RECORD_COLUMNS,
        _other_fields().alias("other_fields"),
    )


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each readable member."""
    values = (
        _with_fields(_with_header_names(blocks.filter(F.isnull("problem"))))
        .select(
            "archive_id",
            "member",
            "record_count",
            "fields",
            F.posexplode("names").alias("col_idx", "column_name"),
        )
        .withColumn("value", normalize_missing_value(F.get("fields", "col_idx")))
    )
    type_rank = (
        F.when(F.isnull("value"), 0)
        .when(F.col("value").rlike(r"\A-?\d++\z"), 1)
        .when(F.col("value").rlike(r"\A-?\d++\.\d++\z"), 2)
        .otherwise(3)
    )
    return values.groupBy("archive_id", "member", "col_idx", "column_name").agg(
        F.count("value").alias("value_count"),
        (F.max("record_count") - F.count("value")).alias("null_count"),
        F.get(F.lit(_TYPE_WIDENING_ORDER), F.max(type_rank)).alias("inferred_type"),
    )


def normalize_missing_value(field: Column) -> Column:
    """Replace any value in ``NULL_VALUES`` with null."""
    return F.when(~field.isin(*NULL_VALUES), field)


def _cast_field(name: str, text: Column) -> Column:
    if name not in _TYPED_COLUMNS:
        return text
    data_type, pattern = _TYPED_COLUMNS[name]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _other_fields() -> Column:
    """Collect values from unknown columns and failed casts. These are rare, so only affected records are scanned."""

    def build_entry(name: Column, value: Column) -> Column:
        return F.struct(name.alias("name"), value.alias("value"))

    invalid_values = {
        name: F.when(F.isnull(name), F.col(f"{name}_text")) for name in _TYPED_COLUMNS
    }
    unknown_fields = F.transform(
        "unknown",
        lambda i: build_entry(
            F.get("names", i), normalize_missing_value(F.get("fields", i))
        ),
    )
    candidates = F.concat(
        unknown_fields,
        F.array(
            *(build_entry(F.lit(name), text) for name, text in invalid_values.items())
        ),
    )
    has_other_fields = (F.array_size("unknown") > 0) | F.coalesce(
        *invalid_values.values()
    ).isNotNull()
    return F.when(
        has_other_fields, F.filter(candidates, lambda entry: entry["value"].isNotNull())
    ).otherwise(F.array())


def _with_header_names(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("names", evaluate_once(split_record(F.col("header"))))


def _with_fields(blocks: DataFrame) -> DataFrame:
    records = blocks.select(
        "*", F.posexplode_outer("records").alias("pos", "record")
    ).drop("records")
    numbered = records.withColumn("record_no", F.expr("records_before + pos + 1"))
    return numbered.withColumn("fields", split_record(F.col("record")))

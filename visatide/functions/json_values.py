"""Strict parsing of collected JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import bind, evaluate_once

_END_SENTINEL = "end of document"


def with_json_document(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``document``; null unless it is exactly one complete JSON object.

    JSON allows duplicate keys, in which case the last value is used. Spark only supports this through a session
    config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn("document", evaluate_once(_parse_json_object(text)))


def _parse_json_object(text: Column) -> Column:
    """Parse a JSON object, rejecting truncated input and trailing content.

    ``from_json`` returns partial results for a truncated document, and Spark's parsers ignore anything after the
    first value. Wrapping the text in an array that ends with a sentinel detects both cases.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            member(pair, "[1]") == _END_SENTINEL, member(pair, "[0]", "variant")
        )

    return F.when(text.rlike(r"\A\s*\{"), bind(wrapped, unwrap))


def member(document: Column | str, path: str, as_type: str = "string") -> Column:
    """Extract the value at a path such as ``result.items[0]``; null if it is missing or cannot be cast."""
    return F.try_variant_get(
        document, f"${path}" if path.startswith("[") else f"$.{path}", as_type
    )


def has_value(document: Column | str, path: str) -> Column:
    """Check whether the value at ``path`` exists and is not JSON null."""
    value = member(document, path, "variant")
    return value.isNotNull() & ~F.is_variant_null(value)

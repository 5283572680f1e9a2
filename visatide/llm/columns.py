"""Column expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Cast ``doc_id`` to long so that it hashes consistently regardless of its stored type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_text() -> Column:
    """Cast ``text`` to string, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_docs_with_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null ID."""
    return docs_df.filter(F.isnotnull("doc_id")).select(doc_id(), doc_text())


def split_words(text: Column | str) -> Column:
    """Split text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def explode_range(count_col: str) -> Column:
    """Generate one row per integer in ``[0, count_col)``. The count must be positive."""
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

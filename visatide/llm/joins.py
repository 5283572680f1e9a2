"""Join helpers that minimize shuffling of document text and salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.operators.joins import split_by_bitmap_filter

_MAX_HOT_KEYS = 10_000
_MIN_ROWS_PER_SALT = 64


def join_by_id(
    docs: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Shuffle hash join on ``doc_id`` with ``annotations_df`` as the build side, so document text is never sorted.

    Annotations grow with the corpus but compress well, so the hint also stops Spark from broadcasting them based on
    their file size.
    """
    return docs.join(annotations_df.hint("shuffle_hash"), "doc_id", how)


def left_join_by_id(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join a table with one row per ``doc_id``, shuffling only the documents that may match."""
    candidates, unmatched = split_by_bitmap_filter(docs, annotations_df, "doc_id")
    return join_by_id(candidates, annotations_df, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def anti_join_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``ids``, shuffling only those that may match."""
    candidates, unmatched = split_by_bitmap_filter(docs, ids, "doc_id")
    return unmatched.unionByName(
        join_by_id(candidates, ids.select("doc_id"), "left_anti")
    )


def skew_join_with_counts(
    df: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``key_counts``, which has one row per join key with that key's row count in ``df`` as ``n``.

    A key with more than 1/10,000 of the rows is salted into buckets of that size by a hash of ``salt_cols``.
    There are at most 10,000 such hot keys, so they are broadcast. Other keys are not replicated.
    """
    total_rows = key_counts.agg(F.sum("n")).first()[0] or 0
    n_salts = F.ceil(F.col("n") / max(total_rows / _MAX_HOT_KEYS, _MIN_ROWS_PER_SALT))
    hot_keys = key_counts.select(*keys, n_salts.alias("_shares")).filter("_shares > 1")
    salt = F.pmod(F.xxhash64(*salt_cols), F.coalesce("_shares", F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "_share", salt
    )
    replicated = key_counts.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_shares").join(replicated, [*keys, "_share"], how).drop("_share")
    )

"""Joins for nullable keys, hot keys and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"
MAX_BROADCAST_ROWS = 10_000

# Enough salt buckets to spread one hot key across the cores of a large cluster.
SALT_COUNT = 4096

_IDS_PER_SALT = 4096

# Maximum size of a bitmap filter in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 1 << 20


def salt_by_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` into one of ``SALT_COUNT`` salt buckets. The salt is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALT_COUNT))


def salt_by_id(id_column: str) -> Column:
    """Derive a salt from an integer id that is unique within its group.

    Consecutive ids share a salt, so small groups use few salt buckets.
    """
    return salt_by_hash(F.floor(F.col(id_column) / _IDS_PER_SALT))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Forces a sort-merge join because Spark decides whether to broadcast by file size, which underestimates the
    highly compressible collected text.
    """
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = [F.equal_null(key, f"_right_{key}") for key in keys]
    return left.join(renamed.hint("merge"), condition, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt: Column, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task, as a window would.

    The aggregates are replicated for each ``salt`` value present in the group and joined back on key and salt,
    so large groups are spread across many tasks and small groups get at most one copy per row.
    """
    salted = rows.withColumn(SALT_COLUMN, salt)
    summary = salted.groupBy(*keys).agg(
        F.collect_set(SALT_COLUMN).alias(SALT_COLUMN),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return null_safe_join(
        salted,
        summary.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN)),
        [*keys, SALT_COLUMN],
    ).drop(SALT_COLUMN)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting the join keys to handle skew."""
    salted = rows.withColumn(SALT_COLUMN, salt)
    salted_lookup = (
        salted.select(*keys, SALT_COLUMN).distinct().join(lookup, list(keys))
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "left",
    most_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast join ``lookup`` if its row count is within the limit, otherwise fall back to ``salted_join``."""
    if lookup.count() <= most_broadcast_rows:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt, how)


def split_by_bitmap_filter(
    rows: DataFrame, filter_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose integer ``key`` may be in ``filter_keys`` and the rest.

    The keys are mapped into a fixed-size bitmap, which is broadcast. False positives increase as the bitmap fills,
    so the first output must still be verified with a join. Both inputs are scanned once per output.
    """

    def word_index(column: str) -> Column:
        return F.pmod(F.shiftright(F.col(column).cast("long"), 6), F.lit(_BITMAP_WORDS))

    def bit_mask(column: str) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(column, F.lit(64)).cast("int")
        )

    bitmap = filter_keys.groupBy(word_index(key).alias("word")).agg(
        F.bit_or(bit_mask(key)).alias("bits")
    )
    aliases = [f"c{position}" for position in range(len(rows.columns))]
    key_alias = aliases[rows.columns.index(key)]
    joined = rows.toDF(*aliases).join(
        F.broadcast(bitmap), word_index(key_alias) == F.col("word"), "left"
    )
    may_match = F.coalesce(
        F.col("bits").bitwiseAND(bit_mask(key_alias)) != 0, F.lit(False)
    )
    return tuple(
        joined.filter(condition).select(*aliases).toDF(*rows.columns)
        for condition in (may_match, ~may_match)
    )

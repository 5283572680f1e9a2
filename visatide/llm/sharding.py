"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.llm.columns import doc_id, doc_text
from visatide.sources.sinks import write_table

_ROWS_PER_RANGE = 1 << 16
_MIN_RANGE_BITS = 7


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Assign ``key`` to a shard with probability proportional to the shard's weight.

    Each shard gets an exponentially distributed score from a hash of the key and shard id, and the lowest score is
    selected. Scores are independent across shards, so adding a shard only moves rows into it, and retiring a shard
    by setting its weight to 0 only moves that shard's rows.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("Shard weights must not be negative, and one must be positive")

    def score_shard(shard: int, weight: float) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, F.lit(shard)), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (-F.log(uniform) / float(weight)).alias("wait"), F.lit(shard).alias("shard")
        )

    return F.array_min(
        F.array(
            *(
                score_shard(shard, weight)
                for shard, weight in enumerate(weights)
                if weight
            )
        )
    )["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], seed: int = 0, **extra_columns: Column
) -> DataFrame:
    """Return ``doc_id``, the ``extra_columns``, ``shard`` and ``slot`` for every row.

    Slots are contiguous from 0 and ordered by a hash of the id, which also randomises the order within a shard. Rows
    are numbered within hash ranges and offset by the cumulative range counts, so no task sorts a whole shard.

    Duplicate rows go to the same shard and get distinct slots, as do rows with a null id. Ties on id are broken by
    the extra columns.
    """
    range_bits = max(
        (docs.count() // (_ROWS_PER_RANGE * max(len(weights), 1))).bit_length(),
        _MIN_RANGE_BITS,
    )
    sort_key = F.xxhash64(F.lit("slot"), F.lit(seed), "doc_id")
    df = docs.select(
        doc_id(),
        F.struct(*(column.alias(name) for name, column in extra_columns.items())).alias(
            "carried"
        ),
    )
    df = df.withColumns(
        {
            "shard": rendezvous_shard(F.col("doc_id"), weights, seed),
            "range": F.shiftright(sort_key, 64 - range_bits),
        }
    )

    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("count")
    offsets_df = (
        df.groupBy("shard", "range")
        .count()
        .select("shard", "range", range_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy(sort_key, "doc_id", "carried")
    )
    slot = (F.col("before") + row_number - 1).alias("slot")
    return df.join(offsets_df, ["shard", "range"]).select(
        "doc_id", "carried.*", "shard", slot
    )


def write_shards(
    docs: DataFrame, path: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Write ``doc_id``, ``text`` and ``slot`` partitioned by shard, and return the table read back from ``path``."""
    return write_table(
        assign_shards(docs, weights, seed, text=doc_text()), path, ["shard"]
    )

"""Partition sizing for high-cardinality aggregations, which have nearly as many keys as rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_COLUMN = "_range"

ROWS_PER_TASK = 1 << 19
MAX_ROWS_PER_TASK = 1 << 21

# Up to this many partitions, Spark writes a shuffle without buffering rows, so let partitions grow before adding more.
_UNBUFFERED_TASKS = 200

# A group is skewed if it exceeds this fraction of ROWS_PER_TASK. A group at the threshold yields about
# _SAMPLED_ROWS rows in the sample.
_SKEW_THRESHOLD = 1 / 16
_SAMPLED_ROWS = 32


def repartition_by_key_range(
    rows: DataFrame, *keys: str, sizes: Mapping[Any, int] | None = None
) -> DataFrame:
    """Range-partition by ``keys``, deriving the partition count from the row count. Equal keys are co-located.

    Grouping by these keys then needs no further shuffle. The input is counted and sampled first, so it should be
    cheap to scan.

    Pass ``sizes`` to skip both scans. It maps each value of the first key to its row count, and that key must have
    bounded cardinality, such as calendar months. A value that spans several partitions is split by a hash of the
    other keys. In this mode the partition id is added as ``RANGE_COLUMN``, and groupings must include that column
    to avoid a shuffle.
    """
    return (
        _repartition_by_row_count(rows, rows.count(), keys)
        if sizes is None
        else _repartition_by_key_sizes(rows, sizes, keys)
    )


def repartition_if_large(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition like ``repartition_by_key_range``, unless all rows fit in a single task."""
    count = rows.count()
    return (
        _repartition_by_row_count(rows, count, keys) if count > ROWS_PER_TASK else rows
    )


def aggregate_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    member: str,
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
    aggregate_colocated: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Aggregate to one row per group of ``keys``, keeping partitions bounded regardless of group count or size.

    Both callbacks take a DataFrame and its grouping columns, and must produce the same results.
    ``aggregate_colocated`` receives groups contained in a single partition, which need no further shuffle.
    ``aggregate`` receives the few skewed groups, distributed by ``member``, or all rows if they fit in a single task.
    """
    group_hash = _hash_keys(keys)
    count, skewed_hashes = _count_and_find_skewed_groups(rows, group_hash)
    if count <= ROWS_PER_TASK:
        return aggregate(rows, keys)

    num_partitions = _get_partition_count(rows, count)
    is_skewed = group_hash.isin(skewed_hashes)
    colocated = (
        rows.filter(~is_skewed)
        .withColumn("_hash", group_hash)
        .repartition(num_partitions, "_hash")
    )
    # Put the hash first so that sorting rarely has to compare the keys themselves.
    aggregated = aggregate_colocated(colocated, ["_hash", *keys]).drop("_hash")
    if not skewed_hashes:
        return aggregated
    return aggregated.unionByName(
        aggregate(
            rows.filter(is_skewed).repartition(num_partitions, *keys, member), keys
        )
    )


def measure_groups(rows: DataFrame, *keys: str) -> tuple[dict[Any, int], list[int]]:
    """Compute ``sizes`` for ``repartition_by_key_range`` and skewed group hashes for ``is_in_groups`` in one pass."""
    stats = _compute_group_stats(rows, _hash_keys(keys), keys[0]).collect()
    return {value: count for value, count, _ in stats}, [
        group_hash for *_, skewed in stats for group_hash in skewed
    ]


def is_in_groups(group_hashes: list[int], *keys: str) -> Column:
    """Test whether a row belongs to one of the groups that ``measure_groups`` returned for these keys; never null."""
    return _hash_keys(keys).isin(group_hashes)


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _count_and_find_skewed_groups(
    rows: DataFrame, group_hash: Column
) -> tuple[int, list[int]]:
    count, skewed_hashes = _compute_group_stats(rows, group_hash).first()
    return count or 0, skewed_hashes


def _compute_group_stats(
    rows: DataFrame, group_hash: Column, *group_by: str
) -> DataFrame:
    """Count all rows and, in the same pass, collect the hashes of skewed groups detected by sampling."""
    max_group_rows = ROWS_PER_TASK * _SKEW_THRESHOLD
    sample_rate = min(1.0, _SAMPLED_ROWS / max_group_rows)
    sizes = (
        rows.select(
            *group_by, F.when(F.rand(0) < sample_rate, group_hash).alias("sampled")
        )
        .groupBy(*group_by, "sampled")
        .count()
    )
    skewed_hash = F.when(
        F.col("count") > max_group_rows * sample_rate, F.col("sampled")
    )
    return sizes.groupBy(*group_by).agg(F.sum("count"), F.collect_list(skewed_hash))


def _repartition_by_row_count(
    rows: DataFrame, count: int, keys: tuple[str, ...]
) -> DataFrame:
    return rows.repartitionByRange(_get_partition_count(rows, count), *keys)


def _repartition_by_key_sizes(
    rows: DataFrame, sizes: Mapping[Any, int], keys: tuple[str, ...]
) -> DataFrame:
    """Repartition into equal-sized ranges using the cumulative row counts of the first key's values."""
    values = sorted((value for value, size in sizes.items() if size), key=str)
    row_counts = [sizes[value] for value in values]
    *starts, total = accumulate(row_counts, initial=0)
    schema = (
        rows.select(keys[0])
        .schema.toNullable()
        .add("_start", "long")
        .add("_length", "long")
    )
    key_ranges = rows.sparkSession.createDataFrame(
        pa.table([values, starts, row_counts], schema.names), schema
    )

    num_partitions = _get_partition_count(rows, total)
    position = F.col("_start") + F.pmod(_hash_keys(keys[1:]), "_length")
    partition_id = F.zeroifnull(
        F.floor(position / max(total, 1) * num_partitions)
    ).cast("int")
    assigned = rows.join(F.broadcast(key_ranges), keys[0], "left").select(
        *rows.columns, partition_id.alias(RANGE_COLUMN)
    )
    return assigned.repartitionById(num_partitions, RANGE_COLUMN)


def _get_partition_count(rows: DataFrame, count: int) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        cores,
        min(ceil(count / ROWS_PER_TASK), _UNBUFFERED_TASKS),
        ceil(count / MAX_ROWS_PER_TASK),
    )

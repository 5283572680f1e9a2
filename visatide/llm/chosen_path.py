"""Candidate generation for a Jaccard self-join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each run buckets all sets by one sampled token. An oversized bucket samples ``1 / threshold`` more tokens on average
and is split by each of them, so two similar sets are expected to share at least one branch while dissimilar sets
are separated. Small buckets are compared pairwise. Enough runs to reach the target recall execute in parallel.
Spark splits a bucket only until it fits in one task, which then continues the recursion without further shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.llm.batches import by_bytes, by_groups, bytes_of, map_batches, numbers_of
from visatide.llm.joins import skew_join_with_counts
from visatide.llm.ragged import (
    union_groups,
    mix64,
    lengths_to_row_ids,
    concat_ranges,
    run_offsets,
)
from visatide.llm.shingles import SKETCH_TOKENS
from visatide.operators.joins import split_by_bitmap_filter
from visatide.workspace import settle_compactly

# A bucket is dense if its mean similarity reaches this fraction of the threshold; splitting would barely shrink it.
_DENSE_BUCKET_RATIO = 0.9
_DENSITY_SAMPLE_TOKENS = 32

_SETS_PER_TASK = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and search parameters for the similarity join.

    ``recall`` applies to a pair that is exactly at the threshold and passes through every level. Nearly all pairs
    reach a small bucket earlier and have a much lower false negative rate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_limit: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.bucket_limit > 1
        ):
            raise ValueError(f"Out of range: {self}")

    def levels(self, count: int) -> int:
        """Return the number of splits needed to reduce ``count`` sets to the bucket limit, if each halves them."""
        return max((count // self.bucket_limit).bit_length(), 1)

    def least_agreement(self) -> int:
        """Return the minimum matching sketch tokens for a candidate pair, using 1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 100
            )
        )

    def runs(self, num_levels: int) -> int:
        """Return the runs needed for a pair at the threshold to share a full-depth path with probability ``recall``."""
        match_counts = np.arange(SKETCH_TOKENS + 1)
        branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = (match_counts >= self.least_agreement()).astype(float)
        for _ in range(num_levels - 1):
            extinction_prob = 1 - survival_prob * match_counts / SKETCH_TOKENS
            survival_prob = 1 - extinction_prob**branches * (
                1 - extra_branch_prob + extra_branch_prob * extinction_prob
            )

        num_runs, miss_prob = 0, self._agreement_chances()
        while miss_prob.sum() > 1 - self.recall:
            num_runs = num_runs + 1
            miss_prob = miss_prob * (1 - self.threshold * survival_prob)
        return num_runs

    def _agreement_chances(self) -> np.ndarray:
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_cells(
    sets_df: DataFrame, config: SimilarityConfig, num_levels: int
) -> DataFrame:
    """Group potentially similar sets (``doc_id``, ``size``, ``roots``, ``sketch``) without enumerating pairs.

    Returns ``cell`` (the candidate group), ``leader`` (its minimum ID) and ``doc_id``. A set may be in several cells.
    """
    # Most root buckets are singletons, so count them before joining the sketches to reduce the shuffle size.
    roots_df = sets_df.select(F.explode("roots").alias("path"), "doc_id")
    members_df, all_fit = _drop_singleton_buckets(roots_df)
    members_df = members_df.join(sets_df.select("doc_id", "size", "sketch"), "doc_id")

    task_sized_dfs, terminal_dfs = [], []
    for splits_left in reversed(range(num_levels)):
        members_df = members_df if all_fit else settle_compactly(members_df)
        task_sized_dfs.append(
            members_df.filter(F.col("n") <= _SETS_PER_TASK).withColumn(
                "splits_left", F.lit(splits_left)
            )
        )
        if all_fit:
            break
        large_df = members_df.filter(F.col("n") > _SETS_PER_TASK).drop("n")
        is_terminal = F.lit(splits_left == 0) | (
            _estimate_mean_similarity() >= _DENSE_BUCKET_RATIO * config.threshold
        )
        aggs = (
            F.count("*").alias("n"),
            F.min("doc_id").alias("leader"),
            is_terminal.alias("crowd"),
        )
        large_df = skew_join_with_counts(
            large_df,
            settle_compactly(large_df.groupBy("path").agg(*aggs)),
            ["path"],
            ["doc_id"],
        )
        terminal_dfs.append(large_df.filter("crowd").select("path", "leader", "doc_id"))
        members_df, all_fit = _drop_singleton_buckets(
            settle_compactly(
                _split_buckets(large_df.filter("NOT crowd"), config.threshold)
            )
        )

    partitioned_df = (
        reduce(DataFrame.unionByName, task_sized_dfs)
        .repartition("path")
        .sortWithinPartitions("path", "doc_id")
    )
    schema = "cell long, leader long, doc_id long"
    cells_df = map_batches(
        partitioned_df,
        lambda batch: _split_recursively(batch, config),
        schema,
        by_groups("path"),
    )
    return reduce(DataFrame.union, terminal_dfs, cells_df)


def _drop_singleton_buckets(members_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the members of buckets with size ``n`` > 1, and whether every bucket fits in one task."""
    counts_df = settle_compactly(
        members_df.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
    )
    joined_df = skew_join_with_counts(
        split_by_bitmap_filter(members_df, counts_df, "path")[0],
        counts_df,
        ["path"],
        ["doc_id"],
    )
    return joined_df, counts_df.filter(F.col("n") > _SETS_PER_TASK).isEmpty()


def _split_buckets(members_df: DataFrame, threshold: float) -> DataFrame:
    def split(batch: pa.RecordBatch) -> list:
        paths, rows = _extend_paths(
            batch["path"].to_numpy(),
            np.arange(len(batch)),
            _read_sketches(batch),
            threshold,
        )
        return [paths, *batch.drop_columns("path").take(rows).columns]

    schema = "path long, doc_id long, size long, sketch binary"
    return map_batches(
        members_df.select("path", "doc_id", "size", "sketch"),
        split,
        schema,
        by_bytes("sketch"),
    )


def _extend_paths(
    paths: np.ndarray, rows: np.ndarray, sketches: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Extend each path with sampled tokens. Sampling hashes the path, so all sets in a bucket use the same positions."""
    paths = paths.view(np.uint64)
    counts = (mix64(paths) / 2.0**64 + 1 / threshold).astype(np.int64)
    hashes = mix64(np.repeat(paths, counts) + concat_ranges(1, counts).view(np.uint64))
    rows = np.repeat(rows, counts)
    return [
        mix64(hashes + sketches[rows, (hashes % SKETCH_TOKENS).view(np.int64)]).view(
            np.int64
        ),
        rows,
    ]


def _estimate_mean_similarity() -> Column:
    """Estimate a bucket's mean similarity from one bit per sampled token; unrelated sets match on it half the time."""
    bit_biases = (
        2
        * F.count_if(F.substring("sketch", position, 1) >= F.lit(b"\x80"))
        / F.count("*")
        - 1
        for position in range(1, _DENSITY_SAMPLE_TOKENS + 1)
    )
    return sum(F.pow(bias, 2) for bias in bit_biases) / _DENSITY_SAMPLE_TOKENS


def _split_recursively(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> list[np.ndarray]:
    """Split complete buckets level by level until each is small enough to compare, dense, or at the depth limit."""
    paths, ids, sizes, splits_left = numbers_of(
        batch, "path", "doc_id", "size", "splits_left"
    )
    sketches = _read_sketches(batch)
    rows = np.arange(len(batch))
    cells = []
    while len(rows):
        offsets = run_offsets(paths)
        counts = np.diff(offsets)
        buckets = lengths_to_row_ids(np.diff(offsets))
        high_bits = np.add.reduceat(
            sketches[rows, :_DENSITY_SAMPLE_TOKENS] >> 7, offsets[:-1], dtype=np.int32
        )
        mean_similarity = np.mean((2 * high_bits / counts[:, None] - 1) ** 2, axis=1)[
            buckets
        ]
        is_small = counts[buckets] <= config.bucket_limit
        should_split = (
            ~is_small
            & (mean_similarity < _DENSE_BUCKET_RATIO * config.threshold)
            & (splits_left[rows] > len(cells))
        )

        roots = np.where(
            is_small | should_split, np.arange(len(rows)), offsets[buckets]
        )
        _link_similar(
            roots,
            np.where(is_small, concat_ranges(0, counts), 0),
            sizes[rows],
            sketches[rows],
            config,
        )
        is_linked = np.bincount(roots)[roots] > 1
        leaders = ids[rows[roots[is_linked]]]
        cells.append([paths[is_linked] ^ leaders, leaders, ids[rows[is_linked]]])

        paths, rows = _extend_paths(
            paths[should_split], rows[should_split], sketches, config.threshold
        )
        order = np.argsort(paths, kind="stable")
        paths, rows = paths[order], rows[order]
    return [np.concatenate(column) for column in zip(*cells)]


def _link_similar(
    roots: np.ndarray,
    before: np.ndarray,
    sizes: np.ndarray,
    sketches: np.ndarray,
    config: SimilarityConfig,
) -> None:
    """Compare set ``i`` with the preceding ``before[i]`` sets and union pairs that pass the size and sketch filters."""
    indices = np.flatnonzero(before)
    min_matches = config.least_agreement()
    for lag in range(1, before.max() + 1):
        indices = indices[before[indices] >= lag]
        sizes_a = sizes[indices]
        sizes_b = sizes[indices - lag]
        candidates = indices[
            np.minimum(sizes_a, sizes_b) / np.maximum(sizes_a, sizes_b)
            >= config.threshold
        ]
        candidates = candidates[
            (sketches[candidates] == sketches[candidates - lag]).sum(
                axis=1, dtype=np.uint8
            )
            >= min_matches
        ]
        union_groups(roots, candidates, candidates - lag)


def _read_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return bytes_of(batch["sketch"])[0].reshape(-1, SKETCH_TOKENS)

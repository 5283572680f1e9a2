"""Verify near-duplicate candidates by exact similarity and count their links.

Each candidate is assigned to one group (the ``team`` column) by its minimum leader, and each group is split into
blocks of bounded size. Groups that share a cell are compared in tiles of two blocks, so a pair is counted once no
matter how many runs found it, and no task holds more than one tile in memory. A large group of near duplicates would
still need many tiles, so its dense core, whose members are guaranteed to be linked to each other, becomes a separate
group that is never compared with itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.llm.batches import by_bytes, by_groups, map_batches, numbers_of
from visatide.llm.chosen_path import SimilarityConfig
from visatide.llm.columns import explode_range
from visatide.llm.joins import join_by_id
from visatide.llm.ragged import union_groups, run_offsets
from visatide.llm.shingles import is_near_consensus, build_shingle_sets, similarities
from visatide.operators.joins import (
    salt_by_hash,
    salted_join,
    split_by_bitmap_filter,
    with_group_totals,
)
from visatide.workspace import settle_compactly

_SETS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 1 << 19

_BOTH_SIDES = 2


def find_verified_links(
    texts: DataFrame, cells: DataFrame, sizes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return rows of a linked shingle set's ``doc_id``, a partial count of document ``links``, and a connected ``root``.

    ``sizes`` holds each set's ``doc_id``, its ``size`` and the number of documents that share it (``copies``).
    """
    groups = cells.groupBy("doc_id").agg(F.xxhash64(F.min("leader")).alias("team"))
    block_assignments = _assign_blocks(
        groups.join(sizes, "doc_id").withColumn("in_core", F.lit(False))
    )
    large_groups = block_assignments.filter(F.col("n") > _SETS_PER_BLOCK)
    if not large_groups.isEmpty():
        core_members = _find_dense_cores(texts, large_groups, config).withColumn(
            "in_core", F.lit(True)
        )
        flagged = (
            block_assignments.drop("in_core")
            .join(core_members, "doc_id", "left")
            .fillna({"in_core": False})
        )
        block_assignments = _assign_blocks(
            flagged.withColumn("team", F.xxhash64("team", "in_core"))
        )

    def count_links(
        shingle_sets: list[np.ndarray],
        ids: np.ndarray,
        copies: np.ndarray,
        sides: np.ndarray,
    ) -> list[np.ndarray]:
        adjacency = similarities(shingle_sets) >= config.threshold
        if sides[0] != _BOTH_SIDES:
            adjacency &= sides[:, None] != sides
        link_counts = adjacency @ copies
        roots = np.arange(len(ids))
        union_groups(roots, *np.nonzero(np.triu(adjacency)))
        return [column[link_counts > 0] for column in (ids, link_counts, ids[roots])]

    tile_links = _map_tiles(
        texts,
        _assign_tiles(cells, block_assignments),
        count_links,
        "doc_id long, links long, root long",
        config,
    )
    return tile_links.union(
        block_assignments.filter("in_core AND n > 1").selectExpr(
            "doc_id", "team_copies - copies", "least_id"
        )
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add group-level aggregates to each member and assign it a ``block`` within its group."""
    with_totals = with_group_totals(
        members.select("doc_id", "size", "copies", "team", "in_core"),
        ["team"],
        salt_by_hash("doc_id"),
        n=F.count("*"),
        blocks=F.ceil(
            F.greatest(
                F.count("*") / _SETS_PER_BLOCK, F.sum("size") / _SHINGLES_PER_BLOCK
            )
        ),
        team_copies=F.sum("copies"),
        least_id=F.min("doc_id"),
    )
    return settle_compactly(with_totals.withColumn("block", _block_id("doc_id")))


def _block_id(member: str) -> Column:
    return F.pmod(F.xxhash64(member), "blocks")


def _find_dense_cores(
    texts: DataFrame, large_groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find core members by comparing each block with the consensus of the block containing the group's minimum id."""

    def select_core_ids(
        shingle_sets: list[np.ndarray],
        ids: np.ndarray,
        _: np.ndarray,
        sides: np.ndarray,
    ) -> list[np.ndarray]:
        block_sets, sample_sets = (
            [shingle_sets[row] for row in np.flatnonzero(sides == side)]
            for side in (0, 1)
        )
        return [
            ids[sides == 0][
                is_near_consensus(block_sets, sample_sets, config.threshold)
            ]
        ]

    replicated_sample = large_groups.filter(
        F.col("block") == _block_id("least_id")
    ).withColumn("block", explode_range("blocks"))
    assignments = large_groups.withColumn("side", F.lit(0)).union(
        replicated_sample.withColumn("side", F.lit(1))
    )
    return _map_tiles(
        texts,
        assignments.withColumn("tile", F.xxhash64("team", "block")),
        select_core_ids,
        "doc_id long",
        config,
    )


def _assign_tiles(cells: DataFrame, block_assignments: DataFrame) -> DataFrame:
    """Assign each candidate to one ``tile`` per block of every group that shares a cell with its own group.

    ``side`` is 0 or 1, even if the other block is empty, or ``_BOTH_SIDES`` when a block is paired with itself.
    """
    cell_groups = (
        cells.join(block_assignments, "doc_id")
        .select("cell", "team", "blocks")
        .distinct()
    )
    group_pairs = (
        cell_groups.drop("blocks")
        .join(cell_groups.toDF("cell", "partner", "partner_blocks"), "cell")
        .drop("cell")
        .distinct()
    )
    paired_members = salted_join(
        block_assignments, group_pairs, ["team"], F.col("block"), "inner"
    ).filter("NOT (in_core AND team = partner)")
    block_key = F.xxhash64("team", "block")
    partner_key = F.xxhash64("partner", "partner_block")
    side = F.when(block_key == partner_key, _BOTH_SIDES).otherwise(
        (block_key > partner_key).cast("int")
    )
    return paired_members.withColumn(
        "partner_block", explode_range("partner_blocks")
    ).withColumns(
        {
            "side": side,
            "tile": F.xxhash64(
                F.least(block_key, partner_key), F.greatest(block_key, partner_key)
            ),
        }
    )


def _map_tiles(
    texts: DataFrame,
    tile_assignments: DataFrame,
    func: Callable[..., list[np.ndarray]],
    schema: str,
    config: SimilarityConfig,
) -> DataFrame:
    """Apply ``func`` to the shingle sets, ids, copy counts and sides of each tile's documents."""

    def process_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        shingle_sets = (
            shingles
            for chunk in by_bytes()([batch])
            for shingles in build_shingle_sets(chunk["text"], config.shingle_words)
        )
        columns = numbers_of(batch, "doc_id", "copies", "side")
        offsets = run_offsets(batch["tile"].to_numpy())
        results = (
            func(
                [next(shingle_sets) for _ in range(start, end)],
                *(column[start:end] for column in columns),
            )
            for start, end in zip(offsets[:-1], offsets[1:])
        )
        return [np.concatenate(parts) for parts in zip(*results)]

    tile_assignments = settle_compactly(
        tile_assignments.select("doc_id", "copies", "side", "tile")
    )
    tile_docs = join_by_id(
        split_by_bitmap_filter(texts, tile_assignments, "doc_id")[0], tile_assignments
    ).dropDuplicates(["doc_id", "side", "tile"])
    partitioned = tile_docs.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return map_batches(partitioned, process_batch, schema, by_groups("tile"))

"""Near-duplicate detection using a Jaccard self-join on word shingles, followed by connected components.

Documents with identical shingle sets are deduplicated first. The Chosen Path algorithm groups the rest into candidate
cells, whose links are then counted exactly. Document pairs are never materialized as rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.llm.batches import by_bytes, map_batches
from visatide.llm.chosen_path import SimilarityConfig, find_candidate_cells
from visatide.llm.columns import select_docs_with_id
from visatide.llm.joins import join_by_id, skew_join_with_counts
from visatide.llm.links import find_verified_links
from visatide.llm.shingles import build_shingle_sets, sketch_sets
from visatide.operators.components import connected_components
from visatide.operators.joins import (
    salt_by_hash,
    salted_join,
    split_by_bitmap_filter,
    with_group_totals,
)
from visatide.workspace import materialize_and_clean_up, settle, settle_compactly


def find_similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``class_id``, ``n_links`` and ``copy_of`` for each ``doc_id``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates. A class is a
    connected component, identified by its minimum id. ``copy_of`` is the minimum id with an identical shingle set.

    Words are split on ASCII whitespace, and a text shorter than one shingle counts as a single shingle. Null or empty
    text has no shingles and no links. Duplicate rows produce one output row, and rows with a null id are dropped.
    """
    ids = select_docs_with_id(docs).select("doc_id").distinct()
    return ids.join(
        materialize_and_clean_up(_find_linked_documents, docs, similarity),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per class from ``find_similarity_classes``, keeping the row with the minimum id."""
    affected_ids = materialize_and_clean_up(
        _find_dropped_or_repeated_ids, docs, similarity
    )
    candidates, unaffected = split_by_bitmap_filter(
        docs.filter(F.isnotnull("doc_id")), affected_ids, "doc_id"
    )
    retained = join_by_id(
        candidates, affected_ids.filter("dropped").select("doc_id"), "left_anti"
    )
    return unaffected.unionByName(retained.dropDuplicates(["doc_id"]))


def _find_dropped_or_repeated_ids(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    dropped_ids = (
        _find_linked_documents(docs, similarity)
        .filter("doc_id <> class_id")
        .select("doc_id", F.lit(True))
    )
    repeated_ids = (
        select_docs_with_id(docs)
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id", F.lit(False))
    )
    return dropped_ids.union(repeated_ids).toDF("doc_id", "dropped")


def _find_linked_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = select_docs_with_id(docs)
    levels = similarity.levels(texts.count())
    unique_sets, duplicates = _deduplicate_sets(
        settle(_compute_sketches(texts, similarity, similarity.runs(levels)))
    )
    copy_counts = duplicates.groupBy(F.col("copy_of").alias("doc_id")).agg(
        F.count("*").alias("copies")
    )

    cells = settle_compactly(find_candidate_cells(unique_sets, similarity, levels))
    sizes = (
        unique_sets.select("doc_id", "size")
        .join(copy_counts, "doc_id", "left")
        .fillna({"copies": 1})
    )
    links = settle_compactly(find_verified_links(texts, cells, sizes, similarity))

    degrees = (
        links.select("doc_id", "links")
        .union(copy_counts.selectExpr("doc_id", "copies - 1"))
        .groupBy("doc_id")
    )
    assignments = degrees.agg(F.sum("links").alias("n_links")).join(
        _assign_class_ids(links), "doc_id", "left"
    )
    assignments = assignments.selectExpr(
        "doc_id AS copy_of", "coalesce(class_id, doc_id) AS class_id", "n_links"
    )
    members = duplicates.union(links.select("doc_id", "doc_id")).distinct()
    return salted_join(
        members, assignments, ["copy_of"], salt_by_hash("doc_id"), "inner"
    )


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate shingle sets by fingerprint, keeping the minimum ``doc_id``.

    Returns the unique sets and a mapping from every document with a duplicated set to that minimum id (``copy_of``).
    """
    first_aggs = (F.first(name).alias(name) for name in ("size", "roots", "sketch"))
    grouped = sketches.groupBy("fingerprint")
    unique_sets = settle_compactly(
        grouped.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), *first_aggs
        )
    )
    shared = unique_sets.filter("n > 1").selectExpr(
        "fingerprint", "doc_id AS copy_of", "n"
    )
    duplicates = skew_join_with_counts(
        sketches.select("doc_id", "fingerprint"), shared, ["fingerprint"], ["doc_id"]
    )
    return unique_sets, settle_compactly(
        duplicates.select("doc_id", "copy_of").distinct()
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, num_runs: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        ids = batch["doc_id"].filter([len(shingles) > 0 for shingles in shingle_sets])
        return [
            ids,
            *sketch_sets(list(filter(len, shingle_sets)), num_runs, similarity.seed),
        ]

    schema = (
        "doc_id long, fingerprint binary, size long, roots array<long>, sketch binary"
    )
    return map_batches(texts, sketch_batch, schema, by_bytes())


def _assign_class_ids(links: DataFrame) -> DataFrame:
    components = connected_components(
        links.select(F.col("doc_id").alias("src"), F.col("root").alias("dst"))
    )
    members = with_group_totals(
        components, ["component"], salt_by_hash("node"), class_id=F.min("node")
    )
    return members.select(F.col("node").alias("doc_id"), "class_id")

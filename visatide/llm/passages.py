"""Exact passage deduplication across a corpus using a sparse suffix array.

Suffixes starting at minimisers are bucketed by their leading words. Single-suffix buckets cannot contain a match, so
only the remaining suffixes are joined to their text, sorted and compared with their neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.llm.batches import binaries_of, by_bytes, by_groups, map_batches
from visatide.llm.columns import select_docs_with_id
from visatide.llm.joins import join_by_id, skew_join_with_counts, left_join_by_id
from visatide.llm.ragged import (
    coverage_mask,
    lengths_to_offsets,
    lengths_to_row_ids,
    concat_ranges,
    find_true_runs,
)
from visatide.llm.suffixes import Minimisers, compare_adjacent_suffixes
from visatide.llm.words import Words
from visatide.operators.joins import split_by_bitmap_filter
from visatide.workspace import materialize_and_clean_up, settle, settle_compactly

MIN_PASSAGE_WORDS = 50

_SUFFIXES_PER_RUN = 1024


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Keep only the first occurrence of every passage of at least ``min_words`` words.

    Returns each row's ``doc_id``, ``n_words``, ``n_repeated_words`` (in any occurrence), ``n_removed_words`` (in any
    but the first), the ``removed`` passages as structs of word positions, and the remaining ``text``. Occurrences are
    ordered by ``doc_id``, then by position; repeats within a single document also count.

    Words are split on ASCII whitespace and are removed along with their trailing whitespace. Null text becomes an
    empty string. Duplicate rows do not count as repeats of each other, and rows with a null id are dropped.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word")
    texts = select_docs_with_id(docs)
    repeated_spans = materialize_and_clean_up(_find_repeated_spans, texts, min_words)
    schema = """
        doc_id long, n_words long, n_repeated_words long, n_removed_words long,
        removed array<struct<start: long, end: long>>, text string"""
    return map_batches(
        left_join_by_id(texts, repeated_spans), _remove_spans, schema, by_bytes()
    )


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return each affected document's repeated ``spans``, with ``is_later`` set on all but the first occurrence.

    Each bucket is sorted in runs of bounded size. Windows left unresolved within a run are aggregated across all
    runs, so splitting a bucket loses no matches.
    """
    salt = F.pmod(
        F.xxhash64("doc_id", "position"), F.ceil(F.col("n") / _SUFFIXES_PER_RUN)
    )
    suffixes = _find_shared_suffixes(texts, length).withColumn(
        "run", F.xxhash64("key", salt)
    )
    ordered = suffixes.repartition("run").sortWithinPartitions(
        "run", "after", "doc_id", "position"
    )
    schema = "doc_id long, start long, end long, is_later boolean, window long"
    compared = map_batches(
        ordered,
        lambda batch: compare_adjacent_suffixes(batch, length),
        schema,
        by_groups("run"),
    )
    candidates = settle_compactly(compared)

    unresolved_windows = candidates.filter("window IS NOT NULL")
    location = F.struct("doc_id", "start")
    repeated_windows = settle_compactly(
        unresolved_windows.groupBy("window").count().filter("count > 1")
    )
    unresolved_windows = split_by_bitmap_filter(
        unresolved_windows, repeated_windows, "window"
    )[0]
    aggs = (
        F.count("*").alias("n"),
        F.min(location).alias("first"),
        F.max(location).alias("last"),
    )
    matches = settle_compactly(
        unresolved_windows.groupBy("window")
        .agg(*aggs)
        .filter("first <> last")
        .drop("last")
    )
    resolved_windows = skew_join_with_counts(
        unresolved_windows, matches, ["window"], ["doc_id", "start"]
    )
    resolved_windows = resolved_windows.withColumn(
        "is_later", location != F.col("first")
    ).select(*candidates.columns)
    spans = candidates.filter("window IS NULL").union(resolved_windows)
    return spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end", "is_later")).alias("spans")
    )


def _find_shared_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Return the suffixes whose key occurs ``n`` > 1 times, with their surrounding words."""

    def extract_keys(batch: pa.RecordBatch) -> list:
        minimisers = Minimisers(batch["text"], length)
        return [minimisers.keys, batch["doc_id"].take(minimisers.rows)]

    def extract_suffixes(batch: pa.RecordBatch) -> list:
        minimisers = Minimisers(batch["text"], length)
        key_counts = batch["wanted"].flatten()
        unique_keys, first_idx = np.unique(key_counts.field("key"), return_index=True)
        key_idx = np.minimum(
            np.searchsorted(unique_keys, minimisers.keys), len(unique_keys) - 1
        )
        mask = unique_keys[key_idx] == minimisers.keys
        counts = key_counts.field("n").take(first_idx[key_idx[mask]])
        ids = batch["doc_id"].take(minimisers.rows[mask])
        return [
            minimisers.keys[mask],
            counts,
            ids,
            minimisers.positions[mask],
            *minimisers.contexts(mask),
        ]

    keys = settle(map_batches(texts, extract_keys, "key long, doc_id long", by_bytes()))
    shared = settle_compactly(
        keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    )
    by_document = skew_join_with_counts(
        split_by_bitmap_filter(keys, shared, "key")[0], shared, ["key"], ["doc_id"]
    ).groupBy("doc_id")
    doc_keys = settle_compactly(
        by_document.agg(F.collect_set(F.struct("key", "n")).alias("wanted"))
    )
    schema = "key long, n long, doc_id long, position long, before binary, after binary"
    return map_batches(
        join_by_id(split_by_bitmap_filter(texts, doc_keys, "doc_id")[0], doc_keys),
        extract_suffixes,
        schema,
        by_bytes(),
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    """Remove the ``is_later`` spans from each text and return the columns of ``remove_repeated_passages``.

    Each text is padded with a sentinel slot after its last word, so passages from adjacent texts never merge.
    """
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    offsets = words.offsets + np.arange(len(batch) + 1)
    rows = lengths_to_row_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        offsets[rows] + np.minimum(spans.field(bound), words.counts[rows])
        for bound in ("start", "end")
    )
    is_later = spans.field("is_later").to_numpy(zero_copy_only=False)
    is_repeated = coverage_mask(offsets[-1], starts, ends)
    is_removed = coverage_mask(offsets[-1], starts[is_later], ends[is_later])

    starts, ends = find_true_runs(is_removed)
    passage_offsets = np.searchsorted(starts, offsets)
    rows = lengths_to_row_ids(np.diff(passage_offsets))
    passages = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )

    line_breaks = words.text_offsets[1:] - 1
    byte_offsets = np.insert(words.starts, words.offsets[1:], line_breaks)
    removed_bytes = byte_offsets[ends] - byte_offsets[starts]
    out_data = np.delete(
        words.data,
        np.concatenate(
            [concat_ranges(byte_offsets[starts], removed_bytes), line_breaks]
        ),
    )
    out_offsets = (
        words.text_offsets
        - np.arange(len(batch) + 1)
        - lengths_to_offsets(removed_bytes)[passage_offsets]
    )
    return [
        batch["doc_id"],
        words.counts,
        *(
            np.diff(lengths_to_offsets(mask)[offsets])
            for mask in (is_repeated, is_removed)
        ),
        pa.ListArray.from_arrays(passage_offsets, passages),
        binaries_of(out_data, out_offsets).view(pa.string()),
    ]

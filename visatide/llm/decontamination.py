"""Detect benchmark text in documents to keep evaluation data out of the training set.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each n-gram of ``window``
words in a benchmark item is a pattern; a shorter item is a single pattern. A document is contaminated if pattern
matches cover at least 5% of its words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.llm.batches import by_bytes, map_batches
from visatide.llm.columns import doc_text, select_docs_with_id
from visatide.llm.joins import anti_join_by_id
from visatide.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_ids,
    hash_ranges,
    run_offsets,
)
from visatide.llm.shared import broadcast_factory
from visatide.llm.words import Words
from visatide.llm.wu_manber import PatternSet
from visatide.workspace import settle_compactly

WINDOW_WORDS = 13

# The pattern index for this much benchmark text takes about 300 MB in each Python worker.
ITEM_BYTES_PER_PASS = 1 << 24

_TEXT_BYTES_PER_SEARCH = 1 << 21
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Return ``n_words``, ``hit_words``, ``item_ids`` and a ``contaminated`` flag for each ``doc_id``.

    ``hit_words`` holds zero-based word positions, and ``item_ids`` is sorted lexicographically. The items of
    ``benchmark`` (``item_id``, ``text``) are broadcast in chunks of about ``item_bytes_per_pass`` bytes, and the corpus
    is scanned once per chunk; document text is never shuffled.

    Null or empty documents are clean, and null or empty items match nothing. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``. Duplicate documents produce one row, duplicate items count once, and rows
    with a null ``doc_id`` are dropped.
    """
    chunk_matches = (
        _find_benchmark_matches(select_docs_with_id(docs), items, window)
        for items in _iter_benchmark_chunks(benchmark, item_bytes_per_pass)
    )
    array_aggs = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name))))
        for name in ("hit_words", "item_ids")
    ]
    doc_matches = (
        reduce(DataFrame.union, chunk_matches)
        .groupBy("doc_id")
        .agg(F.max("n_words"), *array_aggs)
    )
    hit_count = F.size("hit_words")
    is_contaminated = (hit_count > 0) & (
        20 * hit_count.cast("long") >= F.col("n_words")
    )
    return doc_matches.toDF("doc_id", "n_words", "hit_words", "item_ids").withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, and rows with a null ``doc_id``."""
    contaminated_ids = settle_compactly(
        find_contamination(docs, benchmark, window)
        .filter("contaminated")
        .select("doc_id")
    )
    return anti_join_by_id(docs.filter(F.isnotnull("doc_id")), contaminated_ids)


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(F.col("item_id").cast("string"), doc_text()).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_chunks = math.ceil(total_bytes / chunk_bytes)
    for chunk_id in range(n_chunks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_id
        ).toArrow()


def _find_benchmark_matches(
    texts: DataFrame, items: pa.Table, window: int
) -> DataFrame:
    get_index = broadcast_factory(
        texts.sparkSession, _BenchmarkNgramIndex, items, window
    )
    return map_batches(
        texts,
        lambda batch: [batch["doc_id"], *get_index().search(batch["text"])],
        "doc_id long, n_words long, hit_words array<int>, item_ids array<string>",
        by_bytes("text", _TEXT_BYTES_PER_SEARCH),
    )


class _BenchmarkNgramIndex:
    """Index of benchmark n-grams, matched as byte strings after normalizing text to one space around each word."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(pa.array(_normalize_texts(items["text"])[1], pa.binary()))
        ngram_counts, starts, ends = words.windows(window)
        hashes = hash_ranges(words.hashes(), starts, ends)

        # Deduplicate n-grams into patterns, each mapped to a contiguous slice of item ids.
        order = np.argsort(hashes)
        self._item_ids = items["item_id"].to_numpy()[
            lengths_to_row_ids(ngram_counts)[order]
        ]
        self._item_offsets = run_offsets(hashes[order])
        starts, ends = (
            bounds[order[self._item_offsets[:-1]]] for bounds in (starts, ends)
        )
        self._widths = ends - starts
        self._patterns = PatternSet(
            words.data.tobytes(), words.starts[starts] - 1, words.ends[ends - 1] + 1
        )

    def search(
        self, texts: pa.Array
    ) -> tuple[list[int], list[list[int]], list[list[str]]]:
        """Return the word count, matched word positions and matching item ids for each text."""
        word_counts, lines = _normalize_texts(texts)
        offsets = lengths_to_offsets([len(line) + 1 for line in lines])
        hits_by_row = defaultdict(set)
        patterns_by_row = defaultdict(set)
        buffer, row, cursor, word_index = b"\n".join(lines), -1, 0, 0
        for start, pattern_id in sorted(self._patterns.occurrences(buffer)):
            if start >= offsets[row + 1]:
                row = int(np.searchsorted(offsets, start, "right")) - 1
                cursor, word_index = offsets[row], 0
            word_index = word_index + buffer.count(b" ", cursor, start)
            cursor = start
            hits_by_row[row].update(
                range(word_index, word_index + self._widths[pattern_id])
            )
            patterns_by_row[row].add(pattern_id)
        rows = range(len(lines))
        return (
            word_counts,
            [list(hits_by_row.get(row, ())) for row in rows],
            [self._items(patterns_by_row.get(row, ())) for row in rows],
        )

    def _items(self, pattern_ids: Iterable[int]) -> list[str]:
        id_slices = (
            self._item_ids[
                self._item_offsets[pattern_id] : self._item_offsets[pattern_id + 1]
            ]
            for pattern_id in pattern_ids
        )
        return list(set().union(*id_slices) - {None})


def _normalize_texts(texts: pa.Array) -> tuple[list[int], list[bytes]]:
    """Return each text's word count and its normalized form, with one space around each word."""
    word_counts, lines = [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.translate(_NORMALIZATION_TABLE).split()
        word_counts.append(len(words))
        lines.append(b" %s " % b" ".join(words))
    return word_counts, lines

"""Suffix sampling and adjacent-suffix comparison for a word-level sparse suffix array.

The minimiser of a window of ``length`` words is the position of its half-length n-gram with the smallest hash (Roberts
et al., 2004). Identical windows select the same position, so the suffixes at minimisers detect every repeated window,
although they make up only about ``4 / length`` of all suffixes (Grabowski and Raniszewski, 2015).

Each suffix stores, as 32-bit hashes, the words ``before`` and ``after`` its position that its windows cover. A match
never needs to extend beyond this context, since the next sampled suffix of the same passage covers what follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visatide.llm.batches import binaries_of, bytes_of, numbers_of
from visatide.llm.ragged import (
    coverage_mask,
    match_lengths,
    lengths_to_offsets,
    lengths_to_row_ids,
    hash_ranges,
    concat_ranges,
    run_offsets,
)
from visatide.llm.words import Words


class Minimisers:
    """The sampled suffixes of a batch of texts: ``rows``, word ``positions`` and ``keys`` (leading n-gram hashes)."""

    def __init__(self, texts: pa.Array, length: int):
        words = Words(texts)
        ngram_size = (length + 1) // 2
        self._hashes = words.hashes()
        starts = np.arange(max(len(self._hashes) - ngram_size + 1, 0))
        ngram_hashes = hash_ranges(self._hashes, starts, starts + ngram_size)

        # Pack the position into the low bits so that ties go to the leftmost n-gram.
        minima = ngram_hashes >> 32 << 32 | starts.astype(np.uint64)
        span = 1
        ngrams_per_window = length - ngram_size + 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step

        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - length + 1, 0)
        )
        minimisers = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
        runs = run_offsets(minimisers)
        self._places = minimisers[runs[:-1]]
        self._firsts = window_starts[runs[:-1]]
        self._ends = window_starts[runs[1:] - 1] + length
        self.rows = np.searchsorted(words.offsets, self._places, "right") - 1
        self.positions = self._places - words.offsets[self.rows]
        self.keys = ngram_hashes[self._places].view(np.int64)

    def contexts(self, selected: np.ndarray) -> list[pa.Array]:
        """Return the word hashes before and after the ``selected`` suffix positions."""
        hashes = self._hashes.astype(np.uint32)
        anchors = self._places[selected]
        bounds = (self._firsts[selected], anchors), (anchors, self._ends[selected])
        return [
            binaries_of(
                hashes[concat_ranges(start, end - start)],
                lengths_to_offsets(end - start),
            )
            for start, end in bounds
        ]


def compare_adjacent_suffixes(batch: pa.RecordBatch, length: int) -> list:
    """Compare each sorted suffix with the next, extending the match to the left and right.

    Returns ``doc_id``, ``start``, ``end``, ``is_later`` and ``window``. A match of at least ``length`` words emits a
    row for each of its two occurrences, with a null ``window``. When more than two suffixes share a key, adjacent
    comparisons are not enough: the longest match to the left may be with a non-adjacent suffix. For these suffixes,
    each window not yet known to be a later duplicate emits a row with its hash as ``window``.
    """
    keys, counts, doc_ids, positions = numbers_of(
        batch, "key", "n", "doc_id", "position"
    )
    before, after = (batch[side].cast(pa.binary()) for side in ("before", "after"))
    data, offsets = bytes_of(pc.binary_join_element_wise(before, after, b""))
    words = data.view(np.uint32)
    offsets = offsets // 4
    max_left = pc.binary_length(before).to_numpy() // 4
    anchors = offsets[:-1] + max_left
    max_right = np.diff(offsets) - max_left

    a = np.flatnonzero(
        (keys[1:] == keys[:-1])
        & ((doc_ids[1:] != doc_ids[:-1]) | (positions[1:] != positions[:-1]))
    )
    b = a + 1
    left = match_lengths(
        words, anchors[a] - 1, anchors[b] - 1, np.minimum(max_left[a], max_left[b]), -1
    )
    right = match_lengths(
        words, anchors[a], anchors[b], np.minimum(max_right[a], max_right[b])
    )
    a, b, left, right = (
        values[left + right >= length] for values in (a, b, left, right)
    )
    a_is_later = np.where(
        doc_ids[a] == doc_ids[b], positions[a] > positions[b], doc_ids[a] > doc_ids[b]
    )
    earlier = np.where(a_is_later, b, a)
    later = np.where(a_is_later, a, b)

    window_counts = np.where(counts > 2, np.diff(offsets) - length + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    rows = lengths_to_row_ids(window_counts)
    is_unresolved = ~coverage_mask(
        len(words), anchors[later] - left, anchors[later] + right - length + 1
    )[starts]
    starts = starts[is_unresolved]
    rows = rows[is_unresolved]

    source_rows = np.concatenate([earlier, later, rows])
    span_starts = positions[source_rows] - np.concatenate(
        [left, left, anchors[rows] - starts]
    )
    span_ends = positions[source_rows] + np.concatenate(
        [right, right, starts + length - anchors[rows]]
    )
    span_types = np.repeat([0, 1, 2], [len(a), len(a), len(rows)])
    hashes = np.pad(
        hash_ranges(words, starts, starts + length).view(np.int64), (2 * len(a), 0)
    )
    return [
        doc_ids[source_rows],
        span_starts,
        span_ends,
        span_types == 1,
        pa.array(hashes, mask=span_types < 2),
    ]

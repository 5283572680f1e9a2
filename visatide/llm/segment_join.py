"""Task-local similarity join that finds lines within the edit tolerance of an earlier line in an indexed block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visatide.llm.batches import SLICE_BYTES, by_bytes, numbers_of
from visatide.llm.edit_distance import EncodedLines
from visatide.llm.ragged import concat_ranges, run_offsets
from visatide.llm.segments import SegmentIndex, EditTolerance, edit_distance_lower_bound

_BYTES_PER_PROBE = 1 << 21
_PAIRS_PER_WAVE = 1 << 17
_PAIRS_PER_SCREENING = 1 << 10
_CHARS_PER_VERIFICATION = 1 << 19
_LONG_LINE_EDITS = 64


def _iter_text_chunks(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    return (
        chunk["text"]
        for chunk in by_bytes(most_bytes=max_bytes)([pa.record_batch({"text": texts})])
    )


def _count_bigrams(lines: EncodedLines) -> np.ndarray:
    """Count each line's character bigrams in 256 hash bins. Collisions and saturation only understate differences."""
    bins = (lines.points[:-1] * np.uint32(0x85EBCA6B) + lines.points[1:]) * np.uint32(
        0x9E3779B1
    ) >> 24
    total_bins = len(lines.lengths) << 8
    flat_bins = np.repeat(np.arange(0, total_bins, 256), lines.lengths)
    flat_bins[:-1] += bins
    flat_bins[lines.starts + lines.lengths - 1] = total_bins
    return (
        np.minimum(np.bincount(flat_bins)[:total_bins], 127)
        .astype(np.int8)
        .reshape(-1, 256)
    )


class _JoinSide:
    """The lines on one side of the join. Bigram counts are computed lazily and cached."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._bigrams = np.zeros((len(texts), 256), np.int8)
        self._counted = np.zeros(len(texts), bool)

    def bigrams_with(self, rows: np.ndarray) -> np.ndarray:
        uncached_rows = np.unique(rows[~self._counted[rows]])
        if len(uncached_rows):
            chunks = map(
                EncodedLines, _iter_text_chunks(self.texts.take(uncached_rows))
            )
            self._bigrams[uncached_rows] = np.concatenate(
                [_count_bigrams(lines) for lines in chunks]
            )
            self._counted[uncached_rows] = True
        return self._bigrams


class IndexedBlock:
    """An indexed block of sorted (``doc_id``, ``line_no``, ``line``) rows.

    Lines must be non-empty. Matching is cheapest when they have similar lengths.
    """

    def __init__(self, rows: pa.RecordBatch, tolerance: EditTolerance):
        self._rows = rows
        self._tolerance = tolerance
        self._side = _JoinSide(rows["line"])
        self._index = SegmentIndex(
            _iter_text_chunks(rows["line"]), self._side.lengths, tolerance
        )
        self._doc_ids = rows["doc_id"].to_numpy()
        self._places = self._places_of(rows)

    def match_earlier(self, rows: pa.RecordBatch) -> np.ndarray:
        """Flag the rows that match an earlier line in this block. ``rows`` may be the block's own batch or another."""
        row_limits = np.searchsorted(self._places, self._places_of(rows))
        search = _BlockSearch(
            _JoinSide(rows["line"]),
            row_limits,
            self._side,
            self._index,
            self._tolerance,
        )
        row_offset, hits = 0, []
        for texts in _iter_text_chunks(rows["line"], _BYTES_PER_PROBE):
            hits.append(
                self._index.probe(texts, row_limits[row_offset:], rows is self._rows)
            )
            hits[-1][0] += row_offset
            row_offset += len(texts)
            if (
                row_offset == len(rows)
                or sum(chunk_hits.shape[1] for chunk_hits in hits) >= _PAIRS_PER_WAVE
            ):
                search.look_back(*np.hstack(hits))
                hits = []
        return search.matched

    def _places_of(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return integer sort keys that order ``rows`` relative to the block's rows by document and line number."""
        doc_ids, line_nos = numbers_of(rows, "doc_id", "line_no")
        ranks = np.searchsorted(self._doc_ids, doc_ids)
        return ranks << 32 | np.where(
            self._doc_ids.take(ranks, mode="clip") == doc_ids, line_nos, 0
        )


class _BlockSearch:
    def __init__(
        self,
        later: _JoinSide,
        rows_before: np.ndarray,
        earlier: _JoinSide,
        index: SegmentIndex,
        tolerance: EditTolerance,
    ):
        self.later = later
        self.earlier = earlier
        self.index = index
        self.tolerance = tolerance
        self.rows_before = rows_before
        self.matched = np.zeros(len(rows_before), bool)

    def look_back(
        self,
        rows: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Filter and verify index hits in batches, stopping at each line's first match."""
        active = np.arange(len(rows))
        offset = 0
        checked_pairs = np.zeros(0, np.int64)
        while len(active):
            stride = max(_PAIRS_PER_WAVE // len(active), 1)
            counts = np.minimum(ends[active] - starts[active] - offset, stride)
            probes = np.repeat(active, counts)
            pairs = self._aligned(
                rows[probes],
                positions[probes],
                concat_ranges(starts[active] + offset, counts),
            )
            pairs = np.setdiff1d(
                self._screened(pairs), checked_pairs, assume_unique=True
            )
            if len(pairs):
                self._verify(pairs)
                # A pair occurs once per shared segment. Evicting it from this cache only costs a repeat verification.
                checked_pairs = np.concatenate([checked_pairs, pairs])[
                    -_PAIRS_PER_WAVE:
                ]
            offset += stride
            active = active[
                ~self.matched[rows[active]] & (starts[active] + offset < ends[active])
            ]

    def _limits(self, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return self.tolerance.edits(
            np.minimum(self.later.lengths[later], self.earlier.lengths[earlier])
        )

    def _aligned(
        self, later: np.ndarray, positions: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return the distinct candidate pairs that pass the position filter, each encoded as one integer.

        The length difference after the shared segment must not exceed the number of segments that follow it.
        """
        earlier, segment_ids = self.index.owners(entries)
        suffix_diff = (
            self.later.lengths[later]
            - self.earlier.lengths[earlier]
            - (positions - segment_ids * self.index.width)
        )
        is_candidate = (earlier < self.rows_before[later]) & (
            np.abs(suffix_diff) <= self._limits(later, earlier) - segment_ids
        )
        pairs = np.sort((later * len(self.earlier.lengths) + earlier)[is_candidate])
        return pairs[np.diff(pairs, prepend=-1) > 0]

    def _screened(self, pairs: np.ndarray) -> np.ndarray:
        """Filter pairs by the L1 distance of their bigram counts, and sort each line's candidates closest first.

        An edit removes at most two bigrams and adds at most two.
        """
        later, earlier = np.divmod(pairs, len(self.earlier.lengths))
        later_bigrams = self.later.bigrams_with(later)
        earlier_bigrams = self.earlier.bigrams_with(earlier)
        distances = np.empty(len(pairs), np.int16)
        for start in range(0, len(pairs), _PAIRS_PER_SCREENING):
            chunk = slice(start, start + _PAIRS_PER_SCREENING)
            differences = later_bigrams.take(
                later[chunk], axis=0
            ) - earlier_bigrams.take(earlier[chunk], axis=0)
            distances[chunk] = np.abs(differences).sum(axis=1, dtype=np.int16)
        candidates = np.flatnonzero(distances <= 4 * self._limits(later, earlier))
        return pairs[candidates[np.lexsort((distances[candidates], later[candidates]))]]

    def _verify(self, pairs: np.ndarray) -> None:
        """Verify each line's ranked candidates in growing batches, so lines with many near-duplicates exit early."""
        pair_rows = np.stack(np.divmod(pairs, len(self.earlier.lengths)))
        ranks = concat_ranges(0, np.diff(run_offsets(pair_rows[0])))
        rank_limit = 1
        while len(ranks):
            batch = pair_rows[:, ranks < rank_limit]
            chunk_ids = self.later.lengths[batch[0]].cumsum() // _CHARS_PER_VERIFICATION
            for later, earlier in np.hsplit(batch, run_offsets(chunk_ids)[1:-1]):
                self.matched[self._matching(later, earlier)] = True
            is_pending = (ranks >= rank_limit) & ~self.matched[pair_rows[0]]
            pair_rows = pair_rows[:, is_pending]
            ranks = ranks[is_pending]
            rank_limit = 4 * rank_limit

    def _matching(self, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Return the later row of each pair that is within the edit tolerance.

        Long lines all have similar bigram counts, so they are first pruned with a segment-based lower bound.
        """
        a = self.later.texts.take(later)
        b = self.earlier.texts.take(earlier)
        max_edits = self._limits(later, earlier)
        if max_edits.max(initial=0) >= _LONG_LINE_EDITS:
            is_candidate = (
                edit_distance_lower_bound(a, b, 2 * self.tolerance.chars_per_edit // 3)
                <= max_edits
            )
            a = a.filter(is_candidate)
            b = b.filter(is_candidate)
            later = later[is_candidate]
            max_edits = max_edits[is_candidate]
        if not len(later):
            return later
        return later[
            EncodedLines(pa.concat_arrays([a, b])).within(
                *np.arange(2 * len(later)).reshape(2, -1), max_edits
            )
        ]

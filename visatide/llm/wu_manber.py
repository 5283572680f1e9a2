"""Multi-pattern byte string matching (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from visatide.llm.ragged import sliding_uint64_view, mix64

_BLOCK_BYTES = 8
_MAX_SPAN = 64
_LANE_BYTES = 1024
_TABLE_BITS = (12, 25)


class PatternSet:
    """A searchable set of non-empty patterns ``stream[starts[i]:ends[i]]``, which may overlap to save memory.

    The shortest pattern limits the shift distance, so patterns are grouped by length into separate shift tables.
    """

    def __init__(self, stream: bytes, starts: np.ndarray, ends: np.ndarray):
        self._stream = stream
        self._starts = starts
        self._ends = ends
        lengths = ends - starts
        blocks = sliding_uint64_view(stream)
        length_buckets = np.log2(np.minimum(lengths, _MAX_SPAN // 2)).astype(int)
        groups = (
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        )
        self._tables = [
            _ShiftTable(blocks, group, starts[group], int(lengths[group].min()))
            for group in groups
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the start offset and pattern index of every match, including overlapping ones, in arbitrary order."""
        blocks = sliding_uint64_view(text)
        for table in self._tables:
            for start, pattern_id in table.candidates(blocks):
                if text.startswith(
                    self._stream[self._starts[pattern_id] : self._ends[pattern_id]],
                    start,
                ):
                    yield start, pattern_id


class _ShiftTable:
    """Maps the last block of a search window to the distance the window can shift without missing a match.

    The window size is the shortest pattern length, capped at ``_MAX_SPAN``. On a zero shift, a hash of the window's
    last, middle and first blocks selects a bucket of candidate patterns to verify against the text.
    """

    def __init__(
        self,
        blocks: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        min_length: int,
    ):
        self._span = min(min_length, _MAX_SPAN)
        block_size = min(_BLOCK_BYTES, self._span // 2 + 1)
        self._last = self._span - block_size
        self._mask = np.uint64((1 << 8 * block_size) - 1)
        self._bits = int(
            np.clip((16 * len(pattern_ids) * self._span).bit_length(), *_TABLE_BITS)
        )

        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._slots(blocks[starts + offset])] = self._last - offset
        keys = self._bucket_keys(blocks, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._numbers = pattern_ids[order]

    def candidates(self, blocks: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the start offset and pattern index of each candidate match.

        The text is split into lanes so that one vectorized operation advances the windows of all lanes.
        """
        end = len(blocks) - self._span + 1
        window_starts = np.arange(0, end, _LANE_BYTES)
        lane_ends = np.minimum(window_starts + _LANE_BYTES, end)
        while len(window_starts):
            shifts = self._shifts[self._slots(blocks[window_starts + self._last])]
            candidate_starts = window_starts[shifts == 0]
            keys = self._bucket_keys(blocks, candidate_starts)
            bucket_starts = np.searchsorted(self._keys, keys)
            for i in np.flatnonzero(
                self._keys.take(bucket_starts, mode="clip") == keys
            ):
                bucket = self._numbers[
                    bucket_starts[i] : np.searchsorted(self._keys, keys[i], "right")
                ]
                yield from (
                    (int(candidate_starts[i]), pattern_id)
                    for pattern_id in bucket.tolist()
                )
            window_starts = window_starts + np.maximum(shifts, 1)
            is_active = window_starts < lane_ends
            window_starts = window_starts[is_active]
            lane_ends = lane_ends[is_active]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return (mix64(blocks & self._mask) >> (64 - self._bits)).astype(np.int64)

    def _bucket_keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        last, middle, first = (
            blocks[starts + offset] & self._mask
            for offset in (self._last, self._last // 2, 0)
        )
        return mix64(mix64(last) + middle) + first

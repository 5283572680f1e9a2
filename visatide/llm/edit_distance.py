"""Vectorized edit distance checks for pairs of lines, measured in code points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visatide.llm.batches import bytes_of
from visatide.llm.ragged import match_lengths, lengths_to_offsets

_DIAGONALS_PER_BATCH = 1 << 15


class EncodedLines:
    """Lines stored as a flat code point array (``points``), indexed by ``starts`` and ``lengths``."""

    def __init__(self, texts: pa.Array):
        self.points = np.frombuffer(
            str(bytes_of(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def within(self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray) -> np.ndarray:
        """Return a mask of the line pairs (``a``, ``b``) whose Levenshtein distance is at most ``max_edits``."""
        a_starts = self.starts[a]
        b_starts = self.starts[b]
        a_lengths = self.lengths[a]
        b_lengths = self.lengths[b]
        min_lengths = np.minimum(a_lengths, b_lengths)
        prefix_len = match_lengths(self.points, a_starts, b_starts, min_lengths)
        suffix_len = match_lengths(
            self.points,
            a_starts + a_lengths - 1,
            b_starts + b_lengths - 1,
            min_lengths - prefix_len,
            -1,
        )
        trimmed_pairs = np.stack(
            [
                a_starts + prefix_len,
                b_starts + prefix_len,
                a_lengths - prefix_len - suffix_len,
                b_lengths - prefix_len - suffix_len,
                max_edits,
            ]
        )
        is_match = (
            np.maximum(a_lengths, b_lengths) - prefix_len - suffix_len <= max_edits
        )
        candidates = np.flatnonzero(
            ~is_match & (np.abs(a_lengths - b_lengths) <= max_edits)
        )
        batch_size = _DIAGONALS_PER_BATCH // (int(max_edits.max(initial=0)) + 1) + 1
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            is_match[batch] = _reach_the_end(self.points, *trimmed_pairs[:, batch])
        return is_match


def _reach_the_end(
    points: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    a_lengths: np.ndarray,
    b_lengths: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Check whether each pair is within ``max_edits`` using the diagonal algorithm (Ukkonen, 1985).

    Each iteration allows one more edit and updates the furthest position in ``a`` on each diagonal. A diagonal is
    active while it is reachable with the edits used so far and the remaining edits can still reach the final cell, so
    the cost scales with the number of edits rather than the line length. Each pair's row is padded with an inactive
    sentinel diagonal at both ends.
    """
    length_diff = b_lengths - a_lengths
    diagonals = (
        np.arange(-1, max_edits.max() + 2) - (max_edits - length_diff)[:, None] // 2
    )
    active_from = np.abs(diagonals).astype(np.int32)
    active_until = (
        max_edits[:, None] - np.abs(length_diff[:, None] - diagonals)
    ).astype(np.int32)
    active_until[
        (diagonals < -a_lengths[:, None]) | (diagonals > b_lengths[:, None])
    ] = -1
    ends = (
        a[:, None] + np.minimum(a_lengths[:, None], b_lengths[:, None] - diagonals)
    ).ravel()
    b_offsets = ((b - a)[:, None] + diagonals).ravel()
    target_diagonals = np.flatnonzero(diagonals == length_diff[:, None])
    furthest = np.where(diagonals == 0, a[:, None] - 1, -2).ravel()
    n_edits = 0
    while len(
        active := np.flatnonzero((active_from <= n_edits) & (n_edits <= active_until))
    ):
        pos = np.maximum(
            np.maximum(furthest[active], furthest[active + 1]) + 1, furthest[active - 1]
        )
        furthest[active] = pos = np.minimum(pos, ends[active])
        matching = active[
            points.take(pos, mode="clip")
            == points.take(pos + b_offsets[active], mode="clip")
        ]
        pos = furthest[matching]
        furthest[matching] = pos + match_lengths(
            points, pos, pos + b_offsets[matching], ends[matching] - pos
        )
        active_until[furthest[target_diagonals] == ends[target_diagonals]] = -1
        n_edits += 1
    return furthest[target_diagonals] == ends[target_diagonals]

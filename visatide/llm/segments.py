"""Segment index for a partition-based edit distance join (Li, Deng, Wang and Feng, 2011).

A line that allows ``k`` edits is indexed by ``k + 1`` segments, so ``k`` edits must leave at least one intact. All
segments in an index have the same width, so a line needs one probe per character regardless of its edit limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from visatide.llm.batches import bytes_of
from visatide.llm.ragged import (
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    lengths_to_row_ids,
    concat_ranges,
)

_WINDOWS_IN_CACHE = 12_000
_WINDOWS_PER_BATCH = 1 << 16
_MIN_SEGMENTS_PER_ZONE = 4
_HASH_MULTIPLIERS = mix64(np.arange(1, 34, dtype=np.uint64)) | 1
_BLOOM_MASKS = np.array(
    [
        1 << (n & 63) | 1 << (n >> 6) | 1 << (n + 5 * (n >> 6) + 1 & 63)
        for n in range(4096)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold: one edit per ``chars_per_edit`` characters of the shorter line.

    The threshold is capped at ``most_edits`` if set. Short lines, where a single edit changes the meaning, must
    match exactly.
    """

    most_edits: int | None = None
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if (self.most_edits or 0) < 0 or self.chars_per_edit < 2:
            raise ValueError(f"Out of range: {self}")

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each line length."""
        edits = lengths // self.chars_per_edit
        return edits if self.most_edits is None else np.minimum(edits, self.most_edits)


class SegmentIndex:
    """Segment index over lines of similar length. Each entry packs (hash, segment id, row) into a sortable uint64.

    In any match, some intact segment is preceded by no more edits than segments, so it shifts by at most its segment
    id (its index within the line). Entries are therefore partitioned into zones by the positions they can shift to,
    with each zone small enough for the CPU cache.
    """

    def __init__(
        self, chunks: Iterable[pa.Array], lengths: np.ndarray, tolerance: EditTolerance
    ):
        counts = tolerance.edits(lengths) + 1
        self._tolerance = tolerance
        self.width = int((lengths // counts).min())
        self._row_bits = len(counts).bit_length()
        self._last_number = int(counts.max()) - 1
        self._hash_mask = ~np.uint64(
            (1 << self._row_bits + self._last_number.bit_length()) - 1
        )

        keys = np.concatenate([self._segment_keys(texts) for texts in chunks])
        keys |= np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
        starts, ends = np.array(list(self._zone_bounds())).T
        min_ids = self._numbers_at(starts)[0]
        max_ids = self._numbers_at(ends - 1)[1]
        offsets = lengths_to_offsets(
            [
                (counts.clip(min_id, max_id + 1) - min_id).sum()
                for min_id, max_id in zip(min_ids, max_ids)
            ]
        )
        self._keys = np.empty(offsets[-1], np.uint64)
        self._zones = []
        for start, end, min_id, max_id, entries in zip(
            starts, ends, min_ids, max_ids, map(slice, offsets, offsets[1:])
        ):
            self._keys[entries] = keys[
                concat_ranges(
                    lengths_to_offsets(counts)[:-1] + min_id,
                    counts.clip(min_id, max_id + 1) - min_id,
                )
            ]
            self._keys[entries].sort()
            hashes = self._keys[entries] & self._hash_mask
            is_unique = np.arange(min_id, max_id + 1) < counts[:, None]
            duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
            for rows, segment_ids in map(
                self.owners,
                (entries.start + duplicates, entries.start + duplicates + 1),
            ):
                is_unique[rows, segment_ids - min_id] = False
            self._zones.append(
                _Zone(
                    start,
                    end,
                    entries,
                    _BloomFilter(hashes),
                    is_unique[:, start // self.width - min_id :],
                )
            )

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and segment id of each entry."""
        packed_ids = (self._keys[entries] & ~self._hash_mask).view(np.int64)
        return packed_ids & (1 << self._row_bits) - 1, packed_ids >> self._row_bits

    def probe(
        self, texts: pa.Array, row_limits: np.ndarray, is_self_join: bool
    ) -> np.ndarray:
        """Return the row and position of each substring that hits the index, and the start and end of its entries.

        Each line searches the first ``row_limits`` indexed rows. If ``is_self_join`` is set, the lines must
        themselves be rows of the index.
        """
        chars, offsets = _extract_char_bytes(texts)
        chars = np.pad(chars, (0, np.diff(offsets).max()))
        hits = [np.zeros((4, 0), np.int64)]
        for zone in self._zones:
            if candidates := list(
                self._filtered(
                    zone, chars, offsets, row_limits if is_self_join else None
                )
            ):
                hits.append(
                    self._looked_up(
                        zone, *map(np.concatenate, zip(*candidates)), row_limits
                    )
                )
        return np.hstack(hits)

    def _filtered(
        self,
        zone: _Zone,
        chars: np.ndarray,
        offsets: np.ndarray,
        index_rows: np.ndarray | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the rows, positions and hashes of the substrings in a zone that may match segments of other lines."""
        lengths = np.diff(offsets)
        zone_rows = np.flatnonzero(lengths >= zone.first + self.width)
        if not len(zone_rows):
            return
        span = min(zone.end, lengths.max() - self.width + 1) - zone.first
        windows = sliding_window_view(chars, span + self.width - 1)
        step = _WINDOWS_PER_BATCH // span + 1
        for rows in np.split(zone_rows, range(step, len(zone_rows), step)):
            hashes = _hash_windows(
                windows[offsets[rows] + zone.first].ravel(), self.width
            )
            hashes = (hashes.reshape(len(rows), -1)[:, :span] & self._hash_mask).ravel()
            is_candidate = zone.filter.may_hold(hashes)
            if index_rows is not None:
                self_hits = is_candidate.reshape(-1, span)[:, :: self.width][
                    :, : zone.alone.shape[1]
                ]
                self_hits &= ~zone.alone[index_rows[rows], : self_hits.shape[1]]
            indices = np.flatnonzero(is_candidate)
            indices = indices[
                zone.first + indices % span + self.width
                <= lengths[rows[indices // span]]
            ]
            yield rows[indices // span], zone.first + indices % span, hashes[indices]

    def _looked_up(
        self,
        zone: _Zone,
        rows: np.ndarray,
        positions: np.ndarray,
        hashes: np.ndarray,
        row_limits: np.ndarray,
    ) -> np.ndarray:
        keys, (min_ids, max_ids) = self._keys[zone.entries], self._numbers_at(positions)
        probes = np.flatnonzero(min_ids <= max_ids)
        probes = probes[np.argsort(hashes[probes])]
        starts = np.searchsorted(
            keys, hashes[probes] | (min_ids[probes] << self._row_bits).view(np.uint64)
        )
        max_keys = hashes[probes] | ((max_ids[probes] + 1 << self._row_bits) - 1).view(
            np.uint64
        )
        is_hit = (starts < len(keys)) & (keys.take(starts, mode="clip") <= max_keys)
        rows = rows[probes[is_hit]]
        positions = positions[probes[is_hit]]
        starts = starts[is_hit]
        # Near-duplicates share a segment under the same segment id, so this bound skips all later rows in the cluster.
        last_prefixes = (
            keys[np.searchsorted(keys, max_keys[is_hit], "right") - 1] >> self._row_bits
        )
        ends = np.searchsorted(
            keys, last_prefixes << self._row_bits | row_limits[rows].view(np.uint64)
        )
        return np.stack(
            [rows, positions, zone.entries.start + starts, zone.entries.start + ends]
        )[:, starts < ends]

    def _numbers_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum id of the segments that can shift to each position."""
        min_ids = -(-positions // (self.width + 1))
        max_ids = np.full_like(positions, self._last_number)
        return min_ids, (
            np.minimum(max_ids, positions // (self.width - 1))
            if self.width > 1
            else max_ids
        )

    def _zone_bounds(self) -> Iterator[tuple[int, int]]:
        """Yield segment-aligned zone bounds. Zones widen with the maximum shift, so few segments fall in two zones."""
        start = 0
        position_limit = self._last_number * (self.width + 1) + 1
        while start < position_limit:
            end = min(
                start
                + max(_MIN_SEGMENTS_PER_ZONE, start // self.width // 3) * self.width,
                position_limit,
            )
            yield start, end
            start = end

    def _segment_keys(self, texts: pa.Array) -> np.ndarray:
        chars, offsets = _extract_char_bytes(texts)
        counts = self._tolerance.edits(np.diff(offsets)) + 1
        segment_ids = concat_ranges(0, counts)
        hashes = _hash_windows(chars, self.width)[
            np.repeat(offsets[:-1], counts) + segment_ids * self.width
        ]
        return hashes & self._hash_mask | (segment_ids << self._row_bits).view(
            np.uint64
        )


def edit_distance_lower_bound(a: pa.Array, b: pa.Array, width: int) -> np.ndarray:
    """Return a lower bound on each pair's edit distance: every segment of ``a`` missing from ``b`` costs an edit."""
    (a_chars, a_offsets), (b_chars, b_offsets) = _extract_char_bytes(
        a
    ), _extract_char_bytes(b)
    counts = np.diff(a_offsets) // width
    salts = mix64(np.arange(len(a), dtype=np.uint64))
    starts = np.repeat(a_offsets[:-1], counts) + concat_ranges(0, counts) * width
    segment_hashes = _hash_windows(a_chars, width)[starts] + np.repeat(salts, counts)
    window_hashes = np.sort(
        _hash_windows(b_chars, width) + np.repeat(salts, np.diff(b_offsets))
    )
    is_missing = (
        window_hashes.take(np.searchsorted(window_hashes, segment_hashes), mode="clip")
        != segment_hashes
    )
    return np.bincount(lengths_to_row_ids(counts)[is_missing], minlength=len(a))


@dataclass(frozen=True)
class _Zone:
    """An index partition covering a range of positions.

    For each row, ``alone`` flags the segments from the zone's start onwards whose hash is unique in the zone.
    """

    first: int
    end: int
    entries: slice
    filter: _BloomFilter
    alone: np.ndarray


class _BloomFilter:
    """A blocked Bloom filter (three bits in one word per hash) that lets most probes skip the binary search."""

    def __init__(self, hashes: np.ndarray):
        index_bits = max((len(hashes) // 4).bit_length(), 1)
        self._words = np.zeros(1 << index_bits, np.uint64)
        self._shift = 64 - index_bits
        for indices, masks in self._places(hashes):
            np.bitwise_or.at(self._words, indices, masks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        locations = self._places(hashes)
        return np.concatenate(
            [
                self._words.take(indices, mode="wrap") & masks == masks
                for indices, masks in locations
            ]
        )

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(hashes), _WINDOWS_IN_CACHE):
            chunk = hashes[start : start + _WINDOWS_IN_CACHE]
            yield (chunk >> self._shift).view(np.int64), _BLOOM_MASKS.take(
                (chunk >> 30 & 4095).view(np.int64), mode="wrap"
            )


def _extract_char_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the last UTF-8 byte of each character, which is enough for hashing, and the text offsets into them."""
    data, offsets = bytes_of(texts)
    # UTF-8 continuation bytes range from 0x80 to 0xBF.
    has_continuation = np.append(data[1:].view(np.int8) < -64, False)
    return data[~has_continuation], offsets - np.searchsorted(
        np.flatnonzero(has_continuation), offsets
    )


def _hash_windows(chars: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` characters by repeatedly combining the hashes of two smaller windows."""
    chars_per_word = min(width, 8)
    words = sliding_uint64_view(chars.tobytes() + bytes(width - chars_per_word))
    result = np.empty(len(chars), np.uint64)
    for start in range(0, len(result), _WINDOWS_IN_CACHE):
        multipliers = iter(_HASH_MULTIPLIERS)
        hashed_width = chars_per_word
        hashes = words[start : start + _WINDOWS_IN_CACHE + width - chars_per_word] * (
            next(multipliers) << 64 - 8 * chars_per_word
        )
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            combined = hashes[:-step] * next(multipliers)
            combined += hashes[step:]
            hashes = combined
            hashed_width = hashed_width + step
        result[start : start + _WINDOWS_IN_CACHE] = hashes
    return result

"""NumPy operations on ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np

# Base of the polynomial hash. It is odd, so it is invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15

_MAX_COMPARISONS_PER_BATCH = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]``, in constant time per range using prefix sums."""
    powers = np.full(len(values) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros_like(powers)
    np.multiply(values, powers[:-1], out=prefix_sums[1:])
    prefix_sums.cumsum(out=prefix_sums)
    aligned = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    )
    return mix64(aligned + (ends - starts).astype(np.uint64))


def match_lengths(
    values: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the match lengths from positions ``a`` and ``b``, capped at ``limits``; ``step=-1`` scans backwards."""
    lengths = np.zeros(len(a), np.int64)
    active, stride = np.flatnonzero(limits > 0), 4
    while len(active):
        stride = max(min(2 * stride, _MAX_COMPARISONS_PER_BATCH // len(active)), 1)
        offsets = step * (lengths[active, None] + np.arange(stride))
        mismatches = values.take(a[active, None] + offsets, mode="clip") != values.take(
            b[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)


def union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the groups of each ``a`` and ``b`` in place; ``roots`` maps each node to its group's smallest member."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]

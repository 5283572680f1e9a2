"""Word shingle sets, MinHash sketches and exact Jaccard similarity."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from visatide.llm.batches import binaries_of
from visatide.llm.ragged import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_ids,
    hash_ranges,
    run_offsets,
)
from visatide.llm.words import Words

SKETCH_TOKENS = 128

_SHINGLES_PER_PRODUCT = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes. A shorter text forms a single shingle."""
    words = Words(texts)
    counts, starts, ends = words.windows(width)
    hashes = hash_ranges(words.hashes(), starts, ends)
    return [
        sorted_hashes[run_offsets(sorted_hashes)[:-1]]
        for sorted_hashes in map(
            np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1])
        )
    ]


def sketch_sets(sets: list[np.ndarray], num_runs: int, seed: int) -> list:
    """Compute the ``fingerprint``, ``size``, ``roots`` and ``sketch`` columns for non-empty shingle sets.

    Roots and sketch are MinHash values: each samples one shingle, and two sets agree on it with probability equal to
    their Jaccard similarity. Roots have 64 bits, to distinguish sets across a whole corpus; sketch values have 8.
    """
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    all_shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    starts = lengths_to_offsets(sizes)[:-1]
    hash_multipliers = (
        mix64(
            mix64(np.full(1, seed, np.uint64))
            + np.arange(1, num_runs + SKETCH_TOKENS + 1, dtype=np.uint64)
        )
        | 1
    )

    def compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        minima = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        return mix64(np.stack(minima, axis=1).astype(np.uint64)).ravel()

    roots = compute_minhashes(all_shingles, hash_multipliers[:num_runs]).view(np.int64)
    sketches = compute_minhashes(
        all_shingles.astype(np.uint32), hash_multipliers[num_runs:].astype(np.uint32)
    ).astype(np.uint8)
    return [
        [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets],
        sizes,
        pa.ListArray.from_arrays(np.arange(len(sets) + 1) * num_runs, roots),
        binaries_of(sketches, np.arange(len(sets) + 1) * SKETCH_TOKENS),
    ]


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity matrix of non-empty sets, with a zero diagonal.

    Intersection sizes come from multiplying the set-by-shingle incidence matrix by its transpose, in chunks of
    columns. Shingles that occur in only one set are omitted from the matrix.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    doc_freqs = np.diff(run_offsets(all_shingles[order]))
    rows = lengths_to_row_ids(sizes)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        chunk_freqs = doc_freqs[start : start + _SHINGLES_PER_PRODUCT]
        incidence = np.zeros((len(sets), len(chunk_freqs)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(chunk_freqs)]],
            lengths_to_row_ids(chunk_freqs),
        ] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def is_near_consensus(
    sets: list[np.ndarray], sample: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Flag the sets close enough to the consensus that any two of them must meet the Jaccard threshold.

    The consensus is the ``c`` shingles found in a majority of ``sample``. Suppose a set lacks ``m`` of them and has
    ``e`` others. Two sets then have an intersection of at least ``c - m1 - m2`` and a union of at most
    ``c + e1 + e2``, so they meet the threshold ``t`` if ``m + t * e < (1 - t) * c / 2`` holds for both.
    """
    shingles, doc_freqs = np.unique(np.concatenate(sample), return_counts=True)
    consensus = shingles[2 * doc_freqs > len(sample)]
    num_shared = np.array(
        [
            len(np.intersect1d(shingle_set, consensus, assume_unique=True))
            for shingle_set in sets
        ]
    )
    num_missing = len(consensus) - num_shared
    num_extra = np.array([len(shingle_set) for shingle_set in sets]) - num_shared
    return num_missing + threshold * num_extra < (1 - threshold) * len(consensus) / 2

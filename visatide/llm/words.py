"""Vectorized word-level operations on batches of texts, for cases Spark's built-in functions do not cover."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visatide.llm.batches import bytes_of
from visatide.llm.ragged import (
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word boundaries for a batch of non-null texts, split on ASCII whitespace.

    ``data`` holds the newline-terminated UTF-8 texts, located by ``text_offsets``. ``starts`` and ``ends`` are the
    byte offsets of the words, and text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = bytes_of(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        self.starts, self.ends = find_true_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram count per text, and the start and exclusive end word index of each n-gram.

        A text with at least one word but fewer than ``ngram_size`` counts as a single n-gram.
        """
        counts = np.maximum(self.counts - ngram_size + 1, np.minimum(self.counts, 1))
        starts = concat_ranges(self.offsets[:-1], counts)
        return (
            counts,
            starts,
            np.minimum(starts + ngram_size, np.repeat(self.offsets[1:], counts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks. Most words fit in one block."""
        blocks = sliding_uint64_view(self.data.tobytes())
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[starts] & _BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        byte_offsets = 8 * concat_ranges(1, extra_block_counts)
        extra_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return hashes

"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as differences from its minimum, in four sections:

=========  =======================================================================================================
header     the minimum (uint32, little-endian), then a byte each for ``width``, ``exceptions`` and ``high_bytes``
planes     ``width`` bit planes of 16 bytes; plane ``b`` holds bit ``b`` of every difference, packed LSB first
positions  a byte for each exception: the position of a difference that needs more than ``width`` bits
highs      ``high_bytes`` little-endian bytes for each exception: its bits above ``width``
=========  =======================================================================================================

The bit width is chosen to fit a percentile of the block, so a few outliers do not increase it. Blocks vary in size,
and an index of their start offsets allows each to be decoded independently.
"""

from __future__ import annotations

import math

import numpy as np

from visatide.llm.ragged import lengths_to_offsets, lengths_to_row_ids, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 0.9

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's start offset. The last block is padded with the last value."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    differences = blocks - headers["minimum"][:, None]
    rank = max(math.ceil(percentile * BLOCK_SIZE) - 1, 0)
    headers["width"] = _bit_lengths(np.partition(differences, rank, axis=1)[:, rank])
    high_bits = differences >> headers["width"][:, None].astype(np.uint32)
    block_ids, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    matrix = _BlockMatrix(headers)
    for bit in range(matrix.planes.shape[1]):
        plane = np.packbits(differences & np.uint32(1 << bit) != 0, bitorder="little")
        matrix.planes[:, bit] = plane.reshape(-1, _PLANE_BYTES)
    matrix.positions[matrix.exceptions] = positions
    matrix.highs[matrix.exceptions] = (
        high_bits[block_ids, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    return matrix.cells[matrix.used], lengths_to_offsets(matrix.sizes)[:-1]


def decode(
    data: np.ndarray, block_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Decode the values in the range ``[start, end)``, reading only the blocks that contain them."""
    if end <= start:
        return np.zeros(0, np.uint32)
    offsets = block_offsets[start // BLOCK_SIZE : math.ceil(end / BLOCK_SIZE)].astype(
        np.int64
    )
    headers = data[offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    matrix = _BlockMatrix(headers)
    matrix.cells[matrix.used] = data[offsets[0] : offsets[0] + matrix.sizes.sum()]

    values = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(matrix.planes.shape[1])):
        values += values
        values += np.unpackbits(
            matrix.planes[:, bit].ravel(), bitorder="little"
        ).reshape(-1, BLOCK_SIZE)
    block_ids = matrix.exceptions[0]
    high_bits = matrix.highs[matrix.exceptions].view("<u4").ravel()
    values[block_ids, matrix.positions[matrix.exceptions]] |= (
        high_bits << headers["width"][block_ids]
    )
    return (values + headers["minimum"][:, None]).ravel()[start % BLOCK_SIZE :][
        : end - start
    ]


class _BlockMatrix:
    """A byte matrix (``cells``) with one row per block and each section padded to its maximum size.

    The ``used`` mask selects the bytes that are serialized.
    """

    def __init__(self, headers: np.ndarray):
        width, count, high_bytes = (
            headers[name].astype(np.int32)
            for name in ("width", "exceptions", "high_bytes")
        )
        exception_mask = np.arange(count.max()) < count[:, None]
        masks = [
            np.ones((len(headers), _HEADER.itemsize), bool),
            np.repeat(np.arange(width.max()) < width[:, None], _PLANE_BYTES, axis=1),
            exception_mask,
            np.repeat(exception_mask, 4, axis=1)
            & np.tile(np.arange(4) < high_bytes[:, None], count.max()),
        ]
        self.used = np.hstack(masks)
        self.cells = np.zeros(self.used.shape, np.uint8)
        self.sizes = _HEADER.itemsize + width * _PLANE_BYTES + count * (1 + high_bytes)
        self.exceptions = lengths_to_row_ids(count), concat_ranges(0, count)

        header, planes, self.positions, highs = np.hsplit(
            self.cells, np.cumsum([mask.shape[1] for mask in masks[:-1]])
        )
        header[:] = headers.view(np.uint8).reshape(header.shape)
        self.planes = planes.reshape(len(headers), width.max(), _PLANE_BYTES)
        self.highs = highs.reshape(len(headers), count.max(), 4)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]

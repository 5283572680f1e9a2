"""Process Arrow batches as NumPy arrays, splitting them to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visatide.llm.ragged import run_offsets
from visatide.sources.transfer import (
    TRANSFER_BYTES,
    TRANSFER_SETTING,
    Cutter,
    map_stream,
)

__all__ = [
    "SLICE_BYTES",
    "TRANSFER_BYTES",
    "TRANSFER_SETTING",
    "Cutter",
    "binaries_of",
    "by_bytes",
    "by_groups",
    "bytes_of",
    "map_batches",
    "map_stream",
    "numbers_of",
]

# Small enough that arrays with one element per byte of text fit in the CPU cache.
SLICE_BYTES = 1 << 18


def map_batches(
    df: DataFrame,
    transform_fn: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    splitter: Cutter,
) -> DataFrame:
    """Split each partition into batches and map each batch to the columns of ``schema`` with ``transform_fn``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in splitter(batches):
            yield pa.record_batch(list(transform_fn(batch)), schema=arrow_schema)

    return map_stream(df, transform_batches, schema)


def by_bytes(column: str = "text", most_bytes: int = SLICE_BYTES) -> Cutter:
    """Return a splitter that limits ``column`` to ``most_bytes`` per batch; an oversized value gets its own batch."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, start = bytes_of(batch[column])[1], 0
            while start < len(batch):
                end = max(
                    int(np.searchsorted(offsets, offsets[start] + most_bytes, "right"))
                    - 1,
                    start + 1,
                )
                yield batch[start:end]
                start = end

    return split_batches


def by_groups(key: str) -> Cutter:
    """Return a splitter that splits batches only at group boundaries.

    The input must be sorted by the integer column ``key``, and the caller must limit the number of rows per key.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*pending, batch])
            last_group_start = int(run_offsets(combined[key].to_numpy())[-2])
            if last_group_start:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
        yield from pending

    return split_batches


def numbers_of(batch: pa.RecordBatch, *col_names: str) -> list[np.ndarray]:
    """Convert numeric or Boolean columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in col_names]


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of a string or binary array, along with the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binaries_of(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )

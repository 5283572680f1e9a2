"""Pass rows to Python in Arrow batches whose size is bounded regardless of the task's input size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 1 << 22

Cutter = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def map_stream(df: DataFrame, transform: Cutter, schema: StructType | str) -> DataFrame:
    """Apply ``transform`` to each partition in Arrow batches of a few megabytes.

    Sending a batch to Python creates several off-heap copies, and the default batch limit is 64 MB. This function
    therefore lowers the session's limit, unless the user has set one explicitly.
    """
    if df.sparkSession.conf.get(TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        # Python workers are reused across tasks, and Arrow would otherwise retain the memory of its largest batch.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_partition, schema)

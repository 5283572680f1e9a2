"""Expand zip archives in a ``body`` column into rows, passing all other columns through."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visatide.sources import zip_reader
from visatide.sources.transfer import map_stream

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(zip_reader)

_BYTES_PER_BATCH = 1 << 22


def count_files(archives_df: DataFrame) -> DataFrame:
    """Validate each archive and return its ``file_count``, which is null for corrupt archives."""
    return _flat_map_archives(archives_df, zip_reader.file_count, "file_count long")


def extract_member_chunks(archives_df: DataFrame) -> DataFrame:
    """Extract each file as numbered ``content`` chunks; an archive with no files yields one ``problem`` row."""
    schema_ddl = "member_idx int, member string, size_bytes long, sha256 string, chunk_no int, content binary"
    return _flat_map_archives(
        archives_df, zip_reader.member_chunks, f"{schema_ddl}, problem string"
    )


def extract_record_blocks(archives_df: DataFrame) -> DataFrame:
    """Extract each CSV member's unparsed ``records`` in blocks; unreadable input yields rows with a ``problem``.

    ``record_count`` is the total for the member, and ``records_before`` is the block's offset within it.
    """
    schema_ddl = "member string, header string, record_count long, records_before long, records array<string>"
    return _flat_map_archives(
        archives_df, zip_reader.record_blocks, f"{schema_ddl}, problem string"
    )


def extract_member_headers(archives_df: DataFrame) -> DataFrame:
    """Extract the unparsed ``header`` of every readable CSV member."""
    return _flat_map_archives(
        archives_df, zip_reader.member_headers, "member string, header string"
    )


def _flat_map_archives(
    archives_df: DataFrame,
    extract_rows: Callable[[bytes], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    extracted_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(extracted_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_output_batch(
            batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
        ) -> pa.RecordBatch:
            passthrough = batch.drop_columns("body").take(source_indices)
            extracted = pa.RecordBatch.from_pylist(rows, arrow_schema)
            return pa.record_batch(
                passthrough.columns + extracted.columns,
                names=passthrough.schema.names + extracted.schema.names,
            )

        for batch in batches:
            source_indices, rows, estimated_bytes = [], [], 0
            for source_idx, body in enumerate(batch["body"]):
                for row in extract_rows(body.as_py() or b""):
                    source_indices.append(source_idx)
                    rows.append(row)
                    estimated_bytes += (
                        256
                        + len(row.get("content", b""))
                        + sum(map(len, row.get("records", ())))
                    )
                    if estimated_bytes >= _BYTES_PER_BATCH:
                        yield build_output_batch(batch, source_indices, rows)
                        source_indices, rows, estimated_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, source_indices, rows)

    return map_stream(
        archives_df,
        expand_batches,
        StructType(
            archives_df.drop("body").schema.fields + extracted_schema.fields
        ).toNullable(),
    )

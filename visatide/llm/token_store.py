"""Storage for the corpus as one stream of token ids, ordered by ``doc_id``, in patched frame-of-reference blocks.

A store has two directories. ``segments`` has one row per run of whole documents, with their encoded ``blocks``, the
``block_starts`` index, and their ids and lengths. ``parts`` records the stream offset of each partition's segments; it
is written last, so its presence marks the store as complete. Uncompressed Parquet serves only as a container: Spark
commits the files, so any file system works and task retries leave no duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visatide.llm.batches import (
    binaries_of,
    by_bytes,
    bytes_of,
    map_batches,
    map_stream,
)
from visatide.llm.columns import doc_id, doc_text
from visatide.llm.pfor import PERCENTILE, decode, encode
from visatide.llm.ragged import lengths_to_offsets
from visatide.llm.shared import broadcast_factory
from visatide.llm.tokenizing import Encoder
from visatide.operators.joins import lookup_join, salt_by_hash
from visatide.sources.sinks import read_stored, write_table

_SEGMENT_SCHEMA = """
    part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,
    block_starts binary, blocks binary"""
_PART_SCHEMA = "part int, part_start long, part_tokens long"

_TEXT_BYTES_PER_CALL = 1 << 20
_TOKENS_PER_SEGMENT = 1 << 17
_MAX_BROADCAST_PARTS = 2_000_000

# Rows are large, so row groups must be flushed after only a few rows to fit in a reader's memory.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "4",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    percentile: float = PERCENTILE,
) -> None:
    """Tokenize each document, append ``eos_id`` to it, and overwrite the store at ``path``.

    ``tokenizer_file`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. Null or empty text is stored as just the EOS
    token. Duplicate rows are preserved, since a data mix repeats documents on purpose. Ties on id are broken by text,
    and null ids sort first.
    """
    spark = docs.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))
    tokenizer_json = Path(
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ).read_text(encoding="utf-8")
    get_encoder = broadcast_factory(spark, Encoder, tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized_batches = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_encoder().encode(batch["text"])}
            )
            for batch in by_bytes("text", _TEXT_BYTES_PER_CALL)(batches)
        )
        location = {"part": TaskContext.get().partitionId(), "offset": 0}
        for batch in by_bytes("ids", 4 * _TOKENS_PER_SEGMENT)(tokenized_batches):
            segment = _encode_segment(batch, eos_id, percentile)
            yield pa.RecordBatch.from_pylist([location | segment], schema)
            location["offset"] += segment["n_tokens"]

    sorted_df = (
        docs.select(doc_id(), doc_text())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_stream(sorted_df, encode_partition, _SEGMENT_SCHEMA).write.mode(
        "overwrite"
    ).options(**_PARQUET_WRITE_OPTIONS).parquet(f"{path}/segments")

    part_sizes_df = (
        _read_store_table(spark, path, "segments", _SEGMENT_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    write_table(
        part_sizes_df.select("part", part_start.alias("part_start"), "part_tokens"),
        f"{path}/parts",
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary value of little-endian unsigned 32-bit token ids, including the EOS token.
    """

    def decode_segment(batch: pa.RecordBatch) -> list:
        (segment,) = batch.to_pylist()
        offsets = lengths_to_offsets(segment["lengths"])
        token_ids = binaries_of(
            _decode_token_ids(segment, 0, segment["n_tokens"]), offsets
        )
        return [
            segment["doc_ids"],
            segment["start"] + offsets[:-1],
            segment["lengths"],
            token_ids,
        ]

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        _read_segments_with_offsets(spark, path),
        decode_segment,
        schema,
        by_bytes("blocks", 0),
    )


def audit_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole store like ``read_tokens``, replacing ``ids`` with the checksum ``ids_crc32``."""
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens in ``[start, end)`` as rows of ``start`` and ``ids``, decoding only the overlapping blocks."""

    def decode_overlap(batch: pa.RecordBatch) -> list:
        (segment,) = batch.to_pylist()
        local_start = max(start - segment["start"], 0)
        local_end = min(end - segment["start"], segment["n_tokens"])
        return [
            [segment["start"] + local_start],
            [_decode_token_ids(segment, local_start, local_end).tobytes()],
        ]

    parts_df = _read_store_table(spark, path, "parts", _PART_SCHEMA).where(
        f"part_start < {end} AND part_start + part_tokens > {start}"
    )
    part_filter = F.col("part").between(
        *parts_df.agg(F.min("part"), F.max("part")).first()
    )
    segments_df = (
        _read_segments_with_offsets(spark, path)
        .where(part_filter)
        .where(f"start < {end} AND start + n_tokens > {start}")
    )
    return map_batches(
        segments_df, decode_overlap, "start long, ids binary", by_bytes("blocks", 0)
    )


def _encode_segment(batch: pa.RecordBatch, eos_id: int, percentile: float) -> dict:
    data, byte_offsets = bytes_of(batch["ids"])
    token_ids = np.insert(data.view("<u4"), byte_offsets[1:] // 4, eos_id)
    blocks, block_starts = encode(token_ids, percentile)
    return {
        "n_tokens": len(token_ids),
        "doc_ids": batch["doc_id"].to_pylist(),
        "lengths": np.diff(byte_offsets) // 4 + 1,
        "block_starts": block_starts.astype("<u4").tobytes(),
        "blocks": blocks.tobytes(),
    }


def _decode_token_ids(segment: dict, start: int, end: int) -> np.ndarray:
    blocks = np.frombuffer(segment["blocks"], np.uint8)
    block_starts = np.frombuffer(segment["block_starts"], "<u4")
    return decode(blocks, block_starts, start, end).astype("<u4", copy=False)


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    segments_df = _read_store_table(spark, path, "segments", _SEGMENT_SCHEMA)
    parts_df = _read_store_table(spark, path, "parts", _PART_SCHEMA)
    joined_df = lookup_join(
        segments_df,
        parts_df,
        ["part"],
        salt_by_hash("offset"),
        "inner",
        _MAX_BROADCAST_PARTS,
    )
    return joined_df.withColumn("start", F.col("part_start") + F.col("offset"))


def _read_store_table(
    spark: SparkSession, path: str, table_name: str, schema: str
) -> DataFrame:
    return read_stored(spark, f"{path}/{table_name}", StructType.fromDDL(schema))

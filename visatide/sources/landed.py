"""Read downloaded files into the source table schemas, so that the same jobs accept either input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.sources.files import Folder

BYTES_PER_TASK = 1 << 24


def read_extract_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``*.csv`` files under ``input_dir`` as successfully fetched ``eoi_extracts`` rows, with their ``path``."""
    return _decode_content(
        _read_binary_files(spark, input_dir, "*.[cC][sS][vV]", "extract_id"), "payload"
    )


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``*.html`` files under ``input_dir`` as successfully fetched page rows, with their ``path``.

    A top-level file with a numeric name, such as ``17.html``, uses that number as its ``page_id``.
    """
    pages_df = _decode_content(
        _read_binary_files(spark, input_dir, "*.[hH][tT][mM][lL]", "page_id"), "html"
    )
    depth = (
        Folder(spark, input_dir).uri().rstrip("/").replace(":///", ":/").count("/") + 1
    )
    filename_id = F.regexp_extract(
        "path", rf"\A(?:[^/]*/){{{depth}}}(0|-?[1-9][0-9]*)\.html\z", 1
    ).try_cast("long")
    return pages_df.withColumn("page_id", F.coalesce(filename_id, "page_id"))


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``*.zip`` files under ``input_dir`` as successfully fetched ``release_archives`` rows."""
    return _read_binary_files(
        spark, input_dir, "*.[zZ][iI][pP]", "archive_id"
    ).withColumnsRenamed({"path": "url", "content": "body"})


def _decode_content(files_df: DataFrame, output_col: str) -> DataFrame:
    return files_df.withColumn(
        output_col, F.make_valid_utf8(F.col("content").cast("string"))
    ).drop("content")


def _read_binary_files(
    spark: SparkSession, input_dir: str, pattern: str, id_col: str
) -> DataFrame:
    """Read matching files recursively, hashing each path to get an ID that is stable across runs."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(input_dir)
    )
    return _partition_by_size(files_df).select(
        F.xxhash64("path").alias(id_col),
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        "content",
    )


def _partition_by_size(files_df: DataFrame) -> DataFrame:
    """Coalesce by total input size, since Spark's 4 MB per-file open cost leaves each task only a few small files."""
    size_bytes = int(files_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return files_df.coalesce(
        max(
            size_bytes // BYTES_PER_TASK,
            2 * files_df.sparkSession.sparkContext.defaultParallelism,
        )
    )

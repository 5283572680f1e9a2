"""Write text files with custom names, which Spark's built-in writers do not support.

Executors write the files directly, so this scales to any number of files. Each file is written to a unique temporary
path and then moved into place. Readers never see partial files, and task retries and job reruns are idempotent.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions.names import sanitize_path
from visatide.sources.files import Folder
from visatide.sources.transfer import map_stream


def write_files(
    df: DataFrame,
    output_dir: str,
    path_col: Column | str,
    text_col: Column | str,
    order_col: Column | str | None = None,
) -> None:
    """Write each row's ``text_col`` as UTF-8 to ``path_col`` under ``output_dir``, preventing path traversal.

    With ``order_col``, rows that share a path are concatenated in that order. Without it, paths must be unique and
    there is no shuffle. Works on any file system Arrow supports: a local mount, HDFS, S3, GCS or Azure.
    """
    uri = _get_arrow_uri(df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(f"{root}/_drafts")
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["text"].to_pylist())
        )
        for relative_path, file_rows in groupby(rows, itemgetter(0)):
            temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
            target_path = f"{root}/{relative_path}"
            with fs.open_output_stream(temp_path, buffer_size=1 << 16) as file:
                file.writelines(chunk for _, chunk in file_rows)
            fs.create_dir(posixpath.dirname(target_path))
            fs.move(temp_path, target_path)
        yield from ()

    chunks_df = df.select(
        path_col, text_col, F.lit(0) if order_col is None else order_col
    ).toDF("path", "text", "order")
    if order_col is not None:
        chunks_df = chunks_df.repartition("path").sortWithinPartitions("path", "order")
    encoded_df = chunks_df.select(
        sanitize_path(F.col("path")).alias("path"), F.col("text").cast("binary")
    )
    map_stream(encoded_df, write_partition, "path string").write.format("noop").mode(
        "overwrite"
    ).save()


def list_entries(df: DataFrame, base_dir: str, subdir_col: str) -> DataFrame:
    """List entries by ``name`` for each ``subdir_col`` under ``base_dir`` on executors, skipping missing directories."""
    uri = _get_arrow_uri(df.sparkSession, base_dir)
    schema = pa.schema({subdir_col: pa.string(), "name": pa.string()})

    def list_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            entries = [
                {subdir_col: subdir, "name": entry.base_name}
                for subdir in batch[subdir_col].to_pylist()
                for entry in fs.get_file_info(
                    FileSelector(f"{root}/{subdir}", allow_not_found=True)
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)

    return map_stream(
        df.select(subdir_col).distinct(),
        list_subdirs,
        f"{subdir_col} string, name string",
    )


def _get_arrow_uri(spark: SparkSession, directory: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", Folder(spark, directory).uri())

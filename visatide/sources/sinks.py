"""Idempotent writers. Table writers return their output, read back from storage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visatide.sources.files import Folder, escape_glob

log = logging.getLogger(__name__)

VERDICT_COLUMN = "verdict"
ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Standard CSV that preserves whitespace and line breaks. Nulls are empty fields; empty strings are quoted.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The reader also parses quoted empty strings as null unless nullValue is set to a sentinel.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\x00null\x00"}


def write_table(
    rows: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    *,
    keep_other_folders: bool = False,
    max_rows_per_file: int = 0,
) -> DataFrame:
    """Write Parquet, partitioned by the ``folders`` columns.

    Overwrites the whole table, or with ``keep_other_folders`` only the partitions present in ``rows``.
    """
    _build_writer(rows, path, folders, keep_other_folders, max_rows_per_file).parquet(
        path
    )
    return read_stored(rows.sparkSession, path, rows.schema)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_table`` output with an explicit schema, so that empty tables are readable too."""
    return _restore_column_order(
        spark.read.schema(schema).parquet(escape_glob(path)), schema.names
    )


def write_csv(
    rows: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    *,
    keep_other_folders: bool = False,
    max_rows_per_file: int = 0,
) -> DataFrame:
    """Write CSV with the same semantics as ``write_table``; each file starts with a single header row."""
    _build_writer(rows, path, folders, keep_other_folders, max_rows_per_file).options(
        **_CSV_OPTIONS
    ).csv(path)
    reader = rows.sparkSession.read.schema(rows.schema).options(**_CSV_READ_OPTIONS)
    return _restore_column_order(reader.csv(escape_glob(path)), rows.columns)


def write_csv_with_headers(
    rows: DataFrame, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Write the columns in ``headers`` as CSV under their mapped names and read them back under the original names."""
    return write_csv(rows.select(*headers).toDF(*headers.values()), path).toDF(*headers)


def write_texts(
    rows: DataFrame, path: str, partition_col: str, text_col: Column | str
) -> None:
    """Write each row's ``text_col`` followed by a newline, partitioned by ``partition_col``.

    Only the partitions present in ``rows`` are overwritten. Reading the files in name order preserves row order.
    """
    writer = _build_writer(
        rows.select(partition_col, text_col),
        path,
        [partition_col],
        keep_other_folders=True,
    )
    # There are many partitions, so each task commits its own output. A retried task reuses the same file names.
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2).text(
        path, lineSep="\n"
    )


def gathered(rows: DataFrame, *folders: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; Spark splits large partitions across tasks."""
    return rows.hint("rebalance", *folders)


def with_verdict(rows: DataFrame, reason_col: str) -> DataFrame:
    """Mark rows with a non-null ``reason_col`` as quarantined and the rest as accepted."""
    return rows.withColumn(
        VERDICT_COLUMN, F.when(F.isnull(reason_col), ACCEPTED).otherwise(QUARANTINED)
    )


def write_with_quarantine(rows: DataFrame, path: str, reason_col: str) -> DataFrame:
    """Write the rows without a ``reason`` to ``verdict=accepted`` and the others to ``verdict=quarantined``.

    Both sides come out of one pass and one commit, so they always agree. Returns both.
    """
    observed_df, get_metric = observe_metrics(
        with_verdict(rows, reason_col), quarantined=F.count(reason_col)
    )
    stored_df = write_table(observed_df, path, [VERDICT_COLUMN])
    _warn_if_nonzero(
        get_metric("quarantined"),
        "quarantined rows",
        f"{path}/{VERDICT_COLUMN}={QUARANTINED}",
    )
    return stored_df


def filter_accepted(stored_df: DataFrame) -> DataFrame:
    """Return only the accepted rows of a table written with a quarantine."""
    return stored_df.filter(F.col(VERDICT_COLUMN) == ACCEPTED).drop(VERDICT_COLUMN)


def write_report(findings_df: DataFrame, path: str, label: str) -> DataFrame:
    """Write findings to a table, since their number is unbounded, and log the count."""
    observed_df, get_metric = observe_metrics(findings_df, findings=F.count("*"))
    stored_df = write_table(observed_df, path)
    _warn_if_nonzero(get_metric("findings"), label, path)
    return stored_df


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Callable[[str], Any]]:
    """Return ``rows`` with aggregate metrics attached, and a function to look them up by name after the write.

    This must be the last step before the write, or Spark may optimise away the observation along with an empty stage.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    )
    return observed_df, lambda name: observation.get.get(name)


def _restore_column_order(
    stored_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Restore the original column order, since Spark's readers put partition columns last."""
    return stored_df.select(*(f"`{name.replace('`', '``')}`" for name in column_names))


def _warn_if_nonzero(count: int | None, label: str, path: str) -> None:
    if count:
        log.warning("%s: %d, see %s", label, count, path)


def _build_writer(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    keep_other_folders: bool,
    max_rows: int = 0,
) -> DataFrameWriter:
    """Build an overwrite writer. Dynamic mode replaces partitions sequentially, so a first write uses static mode."""
    overwrite_mode = (
        "dynamic"
        if keep_other_folders and Folder(rows.sparkSession, path).exists()
        else "static"
    )
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=max_rows
    )
    return writer.partitionBy(*folders) if folders else writer

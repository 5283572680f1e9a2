"""Stream files from the landing folder, and backfill streaming jobs from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.sources.files import Folder
from visatide.sources.sinks import read_stored, write_table
from visatide.sources.tables import SCHEMAS
from visatide.workspace import clearing_steps, run_concurrently

BYTES_PER_BATCH = 1 << 40

_DELIVERY_COLUMN = "delivery"


def read_landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream a table's landing files with its declared schema, splitting a large backlog into several batches."""
    folder = f"{landing_dir}/{table}"
    Folder(spark, folder).create()
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": BYTES_PER_BATCH}
    reader = spark.readStream.schema(SCHEMAS[table]).options(**options)
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def drain(
    stream: DataFrame,
    store_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of data that has arrived since the last run, then stop.

    If no batch has ever been committed, ``process_batch`` receives an empty one so that the output tables exist.
    Intermediate tables are deleted after each batch.
    """

    def process_and_clean_up(batch: DataFrame, batch_id: int) -> None:
        with clearing_steps():
            process_batch(batch, batch_id)

    spark = stream.sparkSession
    checkpoint_dir = f"{store_dir}/progress"
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    query = writer.foreachBatch(process_and_clean_up).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Folder(spark, f"{checkpoint_dir}/commits").names():
        process_and_clean_up(spark.createDataFrame([], stream.schema), -1)


def replay(
    tables: Mapping[str, DataFrame],
    arrival: str,
    work_dir: str,
    job: Callable[[str], DataFrame],
    deliveries: int,
) -> DataFrame:
    """Backfill a job by splitting ``tables`` into deliveries ordered by ``arrival`` and running it after each one.

    ``job`` takes the landing folder. An interrupted replay resumes when rerun with the same ``work_dir``.
    """
    spark = next(iter(tables.values())).sparkSession
    staging_dirs = {name: f"{work_dir}/staged/{name}" for name in tables}
    run_concurrently(
        spark,
        *(
            partial(
                _stage_deliveries, tables[name], arrival, staging_dirs[name], deliveries
            )
            for name in tables
        ),
    )
    for index in range(deliveries):
        delivery_dir = f"{_DELIVERY_COLUMN}={index}"
        for name, df in tables.items():
            staged_path = f"{staging_dirs[name]}/{delivery_dir}"
            if (
                Folder(spark, staged_path).exists()
                and not read_stored(spark, staged_path, df.schema).isEmpty()
            ):
                Folder(spark, work_dir).move(
                    f"staged/{name}/{delivery_dir}", f"landing/{name}/{index}"
                )
        result = job(f"{work_dir}/landing")
    return result


def _stage_deliveries(
    rows: DataFrame, arrival: str, folder: str, deliveries: int
) -> None:
    """Stage each delivery with a separate write, since a partitioned write would sort each task's entire input."""
    staging_folder = Folder(rows.sparkSession, folder)
    if "complete" in staging_folder.names():
        return
    fractions = [index / deliveries for index in range(deliveries)]
    quantiles = (
        rows.select(
            F.percentile_approx(arrival, fractions, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    boundaries = [
        F.lit(quantile).cast(rows.schema[arrival].dataType)
        for quantile in quantiles[1:]
    ]
    delivery_index = sum(
        ((boundary < F.col(arrival)).cast("int") for boundary in boundaries), F.lit(0)
    )
    splits = {
        f"{folder}/{_DELIVERY_COLUMN}={index}": rows.filter(delivery_index == index)
        for index in range(deliveries)
    }
    run_concurrently(
        rows.sparkSession,
        *(partial(write_table, df, path) for path, df in splits.items()),
    )
    staging_folder.publish_text("complete", "")

"""Incrementally extract and ingest release archives."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visatide.functions.arrays import size_or_zero
from visatide.functions.fetches import is_successful
from visatide.operators.latest import get_latest_per_key
from visatide.plans.releases.discovery import DOWNLOAD_ORDER
from visatide.plans.releases.records import parse_records
from visatide.sources.archives import extract_record_blocks
from visatide.sources.sinks import (
    observe_metrics,
    read_stored,
    write_report,
    write_table,
)
from visatide.sources.versioned import VersionedTable
from visatide.streaming.runner import drain, read_landed
from visatide.workspace import run_concurrently, settle

_FILE_KEY = ["feed_id", "url"]
_STORED_ORDER = [*DOWNLOAD_ORDER, "batch"]
_LOG_COLUMNS = """
    feed_id long, url string, fetched_at timestamp_ntz, archive_id long, csv_members long, record_count long,
    bucket string, batch long"""

RECORDS_PER_BUCKET = 1 << 22

_SHARDS_PER_BUCKET = 16


def ingest_releases(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Update ``records`` with each file's latest valid download, and return the catalog of those downloads.

    Unreadable archives and members are reported under ``quarantine`` and do not replace existing records.
    """
    stream = read_landed(spark, landing_dir, "release_archives").filter(is_successful())
    log_path = f"{store_dir}/downloads"

    def write_downloads(blocks: DataFrame, batch_id: int, buckets: int) -> None:
        log = write_table(
            _summarise_valid_downloads(blocks, batch_id, buckets),
            log_path,
            ["batch"],
            keep_other_folders=True,
        )
        _replace_records(
            open_record_table(spark, store_dir),
            blocks,
            settle(_get_latest_downloads(log, batch_id)),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observed, get_metric = observe_metrics(
            extract_record_blocks(batch), records=F.sum(size_or_zero("records"))
        )
        blocks = settle(observed)
        num_buckets = math.ceil((get_metric("records") or 1) / RECORDS_PER_BUCKET)
        unreadable = blocks.filter("problem <> 'no_csv'").select(
            *_FILE_KEY, *DOWNLOAD_ORDER, "member", "problem"
        )
        quarantine_path = f"{store_dir}/quarantine/batch={batch_id}"
        run_concurrently(
            spark,
            lambda: write_downloads(blocks, batch_id, num_buckets),
            lambda: write_report(
                unreadable, quarantine_path, "unreadable archives and members"
            ),
        )

    drain(stream.select(*_FILE_KEY, *DOWNLOAD_ORDER, "body"), store_dir, process_batch)
    return get_latest_per_key(
        read_stored(spark, log_path, StructType.fromDDL(_LOG_COLUMNS)),
        _FILE_KEY,
        _STORED_ORDER,
    )


def open_record_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Open the records table, partitioned by ``bucket``. Each bucket holds complete files from a single batch."""
    return VersionedTable(spark, f"{store_dir}/records", partition="bucket")


def _summarise_valid_downloads(
    blocks: DataFrame, batch_id: int, buckets: int
) -> DataFrame:
    valid_archive_blocks = blocks.filter(
        "problem IS NULL OR problem NOT IN ('bad_zip', 'empty')"
    )
    return valid_archive_blocks.groupBy(*_FILE_KEY, *DOWNLOAD_ORDER).agg(
        F.count_if(F.col("records_before") == 0).alias("csv_members"),
        F.sum(size_or_zero("records")).alias("record_count"),
        F.concat(
            F.lit(f"{batch_id}-"), F.pmod(F.xxhash64(*_FILE_KEY), F.lit(buckets))
        ).alias("bucket"),
        F.lit(batch_id).cast("long").alias("batch"),
    )


def _get_latest_downloads(log: DataFrame, batch_id: int) -> DataFrame:
    """Return each file's latest download if it is in this batch, with the file's previous bucket in ``replaces``."""
    previous_latest = F.max(
        F.when(F.col("batch") < batch_id, F.struct(*_STORED_ORDER, "bucket"))
    )
    latest_downloads = get_latest_per_key(
        log, _FILE_KEY, _STORED_ORDER, replaces=previous_latest["bucket"]
    )
    return latest_downloads.filter(F.col("batch") == batch_id)


def _replace_records(
    table: VersionedTable, blocks: DataFrame, latest_downloads: DataFrame
) -> None:
    """Write the records of ``latest_downloads``, rewriting only existing buckets that contain a superseded file."""
    new_buckets, stale_buckets = latest_downloads.agg(
        F.collect_set("bucket"), F.collect_set("replaces")
    ).first()
    non_empty_blocks = blocks.filter(size_or_zero("records") > 0).drop(
        "problem", "record_count"
    )
    shard = F.pmod(
        F.xxhash64("archive_id", "member", "records_before"), F.lit(_SHARDS_PER_BUCKET)
    )
    sharded_blocks = non_empty_blocks.join(
        latest_downloads.select("archive_id", "bucket"), "archive_id"
    ).withColumn("share", shard)
    new_records = parse_records(
        sharded_blocks.hint("rebalance", "bucket", "share").drop("share")
    )
    retained_records = table.read_or_empty(new_records, stale_buckets).join(
        latest_downloads, _FILE_KEY, "left_anti"
    )
    table.replace(
        retained_records.unionByName(new_records), {*stale_buckets, *new_buckets}
    )

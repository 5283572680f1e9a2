"""Discover, extract and export each feed's latest release."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.plans.releases import delivery, discovery
from visatide.plans.releases.records import repartition_blocks, parse_records
from visatide.sources.archives import extract_record_blocks
from visatide.sources.sinks import write_report, write_table
from visatide.workspace import run_concurrently, settle


@dataclass(frozen=True)
class IngestResult:
    """The manifest of written files and the typed records they contain."""

    files: DataFrame
    records: DataFrame


def ingest_latest(
    archives: DataFrame,
    output_dir: str,
    run_date: date,
    months_to_check: int = 3,
    row_limit: int = delivery.ROW_LIMIT,
) -> IngestResult:
    """Write the CSV members of each feed's latest valid release under ``files``, then a manifest to ``file_list``.

    File paths and contents depend only on the archive and row limit, so reruns are idempotent. Corrupt archives
    and members, feeds with no release, and records dropped from a split because of a null state are reported.
    """
    candidates = discovery.filter_candidate_downloads(
        archives, run_date, months_to_check
    )
    verified = settle(discovery.verify_archives(candidates))
    # Writing the selection gives Spark its size, allowing a broadcast join that avoids shuffling the archive bodies.
    latest_downloads = write_table(
        discovery.get_latest_valid_downloads(verified), f"{output_dir}/chosen_archives"
    )
    archive_bodies = candidates.join(
        latest_downloads, "archive_id", "left_semi"
    ).select("feed_id", "release", "archive_id", "body")

    unreadable_archives = verified.filter("file_count IS NULL OR file_count = 0")
    feeds_without_release = (
        discovery.summarise_feed_releases(archives, latest_downloads)
        .filter("NOT found")
        .select("feed_id")
    )
    result, *_ = run_concurrently(
        archives.sparkSession,
        lambda: _write_release_files(
            settle(extract_record_blocks(archive_bodies)), output_dir, row_limit
        ),
        lambda: write_report(
            unreadable_archives,
            f"{output_dir}/unreadable_archives",
            "unreadable archives",
        ),
        lambda: write_report(
            feeds_without_release,
            f"{output_dir}/feeds_without_release",
            "feeds without a release",
        ),
    )
    return result


def _write_release_files(
    blocks: DataFrame, output_dir: str, row_limit: int
) -> IngestResult:
    chunks = settle(delivery.assign_file_chunks(blocks, row_limit))
    folder = f"files/row_limit={row_limit}"
    valid_chunks = chunks.filter(F.isnotnull("file_name"))
    member_keys = ("feed_id", "release", "archive_id", "member")
    dropped_counts = (
        chunks.filter(F.isnull("file_name"))
        .groupBy(*member_keys)
        .agg(F.sum(F.size("records")).alias("record_count"))
    )
    unreadable_members = blocks.filter(F.isnotnull("problem")).select(
        *member_keys, "problem"
    )
    run_concurrently(
        blocks.sparkSession,
        lambda: delivery.write_file_chunks(valid_chunks, f"{output_dir}/{folder}"),
        lambda: write_report(
            unreadable_members, f"{output_dir}/unreadable_members", "unreadable members"
        ),
        lambda: write_report(
            dropped_counts,
            f"{output_dir}/null_states",
            "members that lost records without a state",
        ),
    )
    manifest = delivery.build_file_manifest(valid_chunks).withColumn(
        "path", F.concat(F.lit(f"{folder}/"), "path")
    )
    written_blocks = valid_chunks.select(
        *member_keys,
        "header",
        F.col("first_record_no").alias("records_before"),
        "records",
    )
    records = parse_records(
        repartition_blocks(written_blocks.filter("size(records) > 0"))
    ).drop("record_no")
    return IngestResult(write_table(manifest, f"{output_dir}/file_list"), records)

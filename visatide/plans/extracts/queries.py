"""Jobs that process downloaded extracts from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visatide.plans.dashboard.queries import DEFAULT_SITE
from visatide.plans.extracts import (
    consolidation,
    figures,
    lines,
    merge,
    naming,
    outcomes,
)
from visatide.sources.landed import read_extract_files
from visatide.sources.sinks import filter_accepted, write_table, write_with_quarantine
from visatide.sources.tables import read_table
from visatide.workspace import output_folder


def read_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load extracts from the source table or ``csv_folder`` into a typed table and quarantine invalid lines."""
    if csv_folder:
        downloads = read_extract_files(spark, csv_folder).select(
            "extract_id", "path", "payload"
        )
    else:
        downloads = lines.get_successful_downloads(
            _read_extracts_table(spark, data_dir)
        )
    path = f"{output_folder(spark, output_dir, 'extract-lines')}/extract_lines"
    written_lines = write_with_quarantine(
        lines.parse_and_validate_lines(downloads), path, "reject_reason"
    )
    return filter_accepted(written_lines).select(*lines.LINE_COLUMNS)


def merge_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Concatenate each export's monthly CSV files, line for line, under a single header."""
    downloads_with_offsets = merge.compute_download_offsets(
        _read_extracts_table(spark, data_dir)
    )
    merge.write_merged(
        downloads_with_offsets,
        f"{output_folder(spark, output_dir, 'merged-exports')}/merged_exports",
    )
    return merge.number_merged_lines(downloads_with_offsets)


def consolidate_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate overlapping and revised exports into a table with one row per cell."""
    path = f"{output_folder(spark, output_dir, 'consolidated')}/current_cells"
    return write_table(
        consolidation.get_latest_cells(_read_extracts_table(spark, data_dir)), path
    )


def extract_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts in the latest extracts, with lower and upper bounds where small counts are suppressed."""
    return figures.compute_count_bounds(_read_extracts_table(spark, data_dir))


def extract_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes between consecutive downloads of the same export month."""
    return figures.find_revisions(_read_extracts_table(spark, data_dir))


def export_month_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the download outcome of each export month and whether it needs a retry."""
    return outcomes.classify_month_outcomes(_read_extracts_table(spark, data_dir))


def download_links(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Resolve relative download links to absolute URLs and derive their file names."""
    return naming.resolve_download_links(_read_extracts_table(spark, data_dir), site)


def export_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each export's file name and detect name collisions."""
    return naming.export_file_names(_read_extracts_table(spark, data_dir))


def _read_extracts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eoi_extracts")

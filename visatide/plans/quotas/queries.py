"""Entry points for quota page jobs that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful_with_content
from visatide.plans.quotas import allocations, extraction, saved, series, tables
from visatide.sources.landed import read_page_files
from visatide.sources.sinks import write_texts
from visatide.sources.tables import read_documents, read_table
from visatide.workspace import output_folder


def national_quotas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    html_folder: str | None = None,
) -> DataFrame:
    """Extract and write the national visa quota table from the JSON embedded in each page or saved file."""
    pages = (
        _read_saved_pages(spark, html_folder, "national")
        if html_folder
        else _read_pages(spark, data_dir)
    )
    extracted = extraction.extract_national(
        pages, output_folder(spark, output_dir, "quotas")
    )
    return extraction.drop_placeholder_rows(extracted).select(
        "page_id", "row_idx", "column_name", "value"
    )


def state_allocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    html_folder: str | None = None,
) -> DataFrame:
    """Extract and write the state nomination allocation table from each page or saved file."""
    pages = (
        _read_saved_pages(spark, html_folder, "state")
        if html_folder
        else _read_pages(spark, data_dir)
    )
    extracted = extraction.extract_states(
        pages, output_folder(spark, output_dir, "quotas")
    )
    return extraction.drop_placeholder_rows(extracted).select(
        "page_id", "row_idx", "col_idx", "column_name", "value"
    )


def saved_quota_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read saved HTML files from ``data_dir`` and export their visible or embedded tables as CSV."""
    return saved.extract_all_tables(
        read_page_files(spark, data_dir),
        output_folder(spark, output_dir, "saved-tables"),
    )


def quota_run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the national and state extractions and report whether each succeeded, per collection run."""
    return extraction.run_quota_extractions(
        _read_pages(spark, data_dir), output_folder(spark, output_dir, "quotas")
    )


def quota_spreadsheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest national and state tables as one wide-format CSV file each."""
    sheets = extraction.render_latest_tables_as_csv(
        read_table(spark, data_dir, "quota_pages")
    )
    write_texts(
        sheets,
        f"{output_folder(spark, output_dir, 'quotas')}/spreadsheets",
        "page_kind",
        "csv",
    )
    return sheets


def hidden_json_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTML from each national page's hidden form field, reporting the reason for any failure."""
    national_pages = _read_pages(spark, data_dir).filter(
        (F.col("page_kind") == "national") & is_successful_with_content("html")
    )
    return tables.extract_hidden_content(national_pages).select(
        "page_id", "outcome", "item_count", "content_html"
    )


def allocation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each state's nomination allocations."""
    return allocations.find_allocation_changes(
        allocations.extract_allocations(_read_pages(spark, data_dir))
    )


def allocation_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the state allocations on each page sum to the published total."""
    return allocations.check_totals(_read_pages(spark, data_dir))


def harmonise_quota_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize national tables with varying layouts into a typed series by program year, stream and category."""
    return series.build_quota_series(
        _read_pages(spark, data_dir), output_folder(spark, output_dir, "quota-series")
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "quota_pages")


def _read_saved_pages(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read saved HTML files as a single run in which all pages have the given kind."""
    return read_page_files(spark, folder).withColumns(
        {"page_kind": F.lit(kind), "run_id": F.lit(0).cast("long")}
    )

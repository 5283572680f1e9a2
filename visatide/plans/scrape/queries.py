"""Table scraping and row cleaning queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.plans.quotas.tables import STREAM_COLUMN
from visatide.plans.scrape import export, pages, ragged, sheets, stacking
from visatide.sources.landed import read_page_files
from visatide.sources.sinks import VERDICT_COLUMN, write_report, write_with_quarantine
from visatide.sources.tables import read_documents, read_table
from visatide.workspace import output_folder, settle

_MAIN_COLUMNS = {
    STREAM_COLUMN: "visa_stream",
    "Occupation": "occupation",
    "State": "state",
    "Points": "points",
    "Places": "places",
}


def table_scrape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    html_folder: str | None = None,
) -> DataFrame:
    """Export the tables of each result page, or file in ``html_folder``, to CSV, retaining pages with no data."""
    pages_df = (
        read_page_files(spark, html_folder) if html_folder else _pages(spark, data_dir)
    )
    return export.export_tables(pages_df, output_folder(spark, output_dir, "scrape"))


def tagged_table_scrape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each search's rows with its parameters; a page with no data is quarantined with its HTML."""
    tagged_df = pages.build_tagged_rows(
        pages.with_data_tables(_pages(spark, data_dir).filter(F.isnotnull("html")))
    )
    path = f"{output_folder(spark, output_dir, 'tagged-scrape')}/tagged_rows"
    return write_with_quarantine(tagged_df, path, "note").drop("html", VERDICT_COLUMN)


def page_spreadsheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide CSV file per result page with data, unioning its tables by column name."""
    sheets_dir = f"{output_folder(spark, output_dir, 'sheets')}/page_spreadsheets"
    return sheets.write_page_sheets(
        pages.with_data_tables(_pages(spark, data_dir)), sheets_dir
    )


def search_spreadsheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide CSV file per search, named and tagged by its parameters, or a placeholder if it has no results."""
    parsed_df = pages.with_data_tables(
        _pages(spark, data_dir).filter(F.isnotnull("html"))
    )
    return sheets.write_search_sheets(
        parsed_df, f"{output_folder(spark, output_dir, 'sheets')}/search_spreadsheets"
    )


def html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every table of every result page into rows of cell text."""
    return pages.table_rows(_pages(spark, data_dir))


def html_table_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand each table's merged cells to their grid positions and report tables that are too wide to index."""
    grids_df = settle(pages.grids(_pages(spark, data_dir)))
    path = f"{output_folder(spark, output_dir, 'grids')}/failed_tables"
    write_report(
        grids_df.filter(F.isnotnull("failure")).drop("rows"),
        path,
        "tables that cannot be laid out",
    )
    return pages.explode_grid_positions(grids_df)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip invisible characters and surrounding whitespace from scraped cells and convert blanks to null."""
    return ragged.clean_cells(_rows(spark, data_dir))


def align_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank rows and pad ragged ones to their table's width."""
    return ragged.align_to_table_width(_rows(spark, data_dir))


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten multi-level headers to their last level and drop duplicate columns from every row."""
    return ragged.flatten_headers(_rows(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the blanks left by merged cells in the Visa Stream column."""
    return ragged.forward_fill_column(
        _rows(spark, data_dir), STREAM_COLUMN, "visa_stream"
    )


def outer_concat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all scraped tables by column name, write them as one wide table and return its main columns."""
    path = f"{output_folder(spark, output_dir, 'stacked-tables')}/stacked_tables"
    stored_df = stacking.write_wide_table(
        _rows(spark, data_dir), path, list(_MAIN_COLUMNS)
    )
    return stored_df.select(
        "table_id",
        "row_idx",
        *(F.col(title).alias(name) for title, name in _MAIN_COLUMNS.items()),
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and short-row counts of every scraped table."""
    return ragged.compute_table_shapes(_rows(spark, data_dir))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "result_pages")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_rows")

"""Export tables from scraped pages as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.plans.scrape.pages import (
    NO_DATA_NOTE,
    explode_data_cells,
    with_data_tables,
)
from visatide.sources.sinks import observe_metrics, write_csv, write_table
from visatide.workspace import run_concurrently, settle

log = logging.getLogger(__name__)


def export_tables(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the combined rows of all pages as CSV under ``rows``, then read them back and return them.

    Each page's rows are contiguous and in order. The ``pages`` output records the row and column counts per page;
    for pages with no data, it points to the HTML saved under ``raw_html`` instead.
    """
    source_cols = [name for name in ("page_id", "path") if name in pages.columns]
    parsed = settle(with_data_tables(pages).select(*source_cols, "tables", "html"))
    raw_html_path = f"{output_dir}/raw_html"
    is_empty = F.array_size("tables") == 0
    page_summary, get_metric = observe_metrics(
        parsed.select(
            *source_cols,
            F.array_size(F.flatten("tables.rows")).alias("rows_saved"),
            F.array_size(F.array_distinct(F.flatten("tables.names"))).alias(
                "columns_saved"
            ),
            F.when(is_empty, raw_html_path).alias("html_saved_to"),
            F.when(is_empty, NO_DATA_NOTE).alias("note"),
        ),
        rows=F.sum("rows_saved"),
        columns=F.max("columns_saved"),
        empty=F.count("note"),
    )
    rows, *_ = run_concurrently(
        pages.sparkSession,
        lambda: write_csv(explode_data_cells(parsed), f"{output_dir}/rows"),
        lambda: write_csv(page_summary, f"{output_dir}/pages"),
        lambda: write_table(
            parsed.filter(is_empty).select("page_id", "html"), raw_html_path
        ),
    )
    log.info(
        "Saved %s rows of up to %s columns; %s pages had none",
        get_metric("rows"),
        get_metric("columns"),
        get_metric("empty"),
    )
    return rows

"""Export visible and embedded tables from saved quota pages without cleaning them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import evaluate_once, size_or_zero
from visatide.functions.delimited import join_record
from visatide.functions.html_tables import (
    grid_width,
    expand_row,
    get_expansion_error,
    parse_table_grids,
)
from visatide.functions.names import id_bucket_folder
from visatide.plans.quotas.tables import extract_hidden_content
from visatide.sources.named_files import write_files
from visatide.sources.sinks import write_report, write_table
from visatide.workspace import run_concurrently, settle


def extract_all_tables(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write each table in the ``read_page_files`` output as a CSV file under ``tables`` and return all rows.

    Tables come from the hidden form field if the page has one, and from the page's own HTML otherwise.
    ``files`` records each file's table count and the reason if it is zero; ``failed_tables`` lists oversized tables.
    """
    content = extract_hidden_content(pages)
    origin = F.when(F.col("outcome") == "ok", "hidden").when(
        F.col("outcome") == "no_field", "page"
    )
    markup = F.when(origin == "page", F.col("html")).otherwise(F.col("content_html"))
    parsed = settle(
        content.select(
            "page_id",
            "path",
            origin.alias("origin"),
            parse_table_grids(markup).alias("grids"),
        )
    )

    reason = F.when(F.isnull("origin"), "bad_json").when(
        size_or_zero("grids") == 0, "no_table"
    )
    file_summary = parsed.select(
        "page_id",
        "path",
        "origin",
        size_or_zero("grids").alias("table_count"),
        reason.alias("reason"),
    )
    grids = parsed.select(
        "page_id", "path", "origin", F.posexplode("grids").alias("table_idx", "grid")
    )
    validated = grids.withColumn(
        "failure", evaluate_once(get_expansion_error(F.col("grid")))
    )
    tables = _with_rows(validated.filter(F.isnull("failure")))

    file_path = F.format_string(
        "%s/%d_table_%d.csv", id_bucket_folder("page_id"), "page_id", "table_idx"
    )
    csv_text = F.array_join(
        F.array_append(F.transform("rows.cells", join_record), ""), "\n"
    )
    failed_tables = validated.filter(F.isnotnull("failure")).drop("grid")
    run_concurrently(
        pages.sparkSession,
        lambda: write_files(tables, f"{output_dir}/tables", file_path, csv_text),
        lambda: write_table(file_summary, f"{output_dir}/files"),
        lambda: write_report(
            failed_tables,
            f"{output_dir}/failed_tables",
            "tables that cannot be laid out",
        ),
    )
    return tables.select("page_id", "origin", "table_idx", F.inline("rows"))


def _with_rows(grids: DataFrame) -> DataFrame:
    """Add a ``rows`` array of ``row_idx`` and ``cells`` padded to the table width, skipping rows with no cells."""

    def pad_row(spans: Column, row_idx: Column) -> Column:
        pad_count = (
            F.col("width") - F.try_element_at(spans, F.lit(-1))["right"] - 1
        ).cast("int")
        cells = F.concat(expand_row(spans), F.array_repeat(F.lit(None), pad_count))
        return F.when(
            F.size(spans) > 0, F.struct(row_idx.alias("row_idx"), cells.alias("cells"))
        )

    grids_with_width = grids.withColumn(
        "width", evaluate_once(grid_width(F.col("grid")))
    )
    return grids_with_width.withColumn(
        "rows", F.filter(F.transform("grid.rows.stretches", pad_row), F.isnotnull)
    )

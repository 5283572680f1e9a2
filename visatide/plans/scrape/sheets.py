"""Combine the tables of each result page into one wide CSV sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import bind, evaluate_once, index_of
from visatide.functions.delimited import join_record
from visatide.functions.names import (
    id_bucket_folder,
    suffix_duplicate_names,
    occurrences,
    sanitize_path,
)
from visatide.plans.scrape.pages import (
    NO_DATA_NOTE,
    SEARCH_PARAMETERS,
    with_search_tags,
)
from visatide.sources.named_files import write_files
from visatide.workspace import run_concurrently, settle

# Sheet column that identifies each row's source table.
SOURCE_COLUMN = "_source_table_idx"

_SHEET_COLUMNS = ("row_count", "column_count", "csv")


def write_page_sheets(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``<page_id>.csv`` for each page from ``with_data_tables`` that has data, and return the sheets."""
    sheets_df = settle(
        with_sheet(parsed_df.filter(F.array_size("tables") > 0)).select(
            "page_id", *_SHEET_COLUMNS
        )
    )
    write_files(
        sheets_df,
        output_dir,
        F.format_string("%s/%d.csv", id_bucket_folder("page_id"), "page_id"),
        _append_newline("csv"),
    )
    return sheets_df


def write_search_sheets(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one sheet per search, named and tagged by its parameters, and return the sheets with their ``path``.

    A page with no data gets a single placeholder record that points to its HTML, saved in the same directory.
    """
    is_empty = F.array_size("tables") == 0
    path_stem = F.concat_ws("/", id_bucket_folder("page_id"), "page_id", "output_name")
    tags = [(name, F.col(name)) for name in SEARCH_PARAMETERS]
    placeholder_record = dict(
        [("html_saved_to", F.lit("page.html")), ("note", F.lit(NO_DATA_NOTE)), *tags]
    )
    placeholder_cols = {
        "column_count": F.lit(len(placeholder_record)),
        "csv": F.concat_ws(
            "\n",
            F.lit(",".join(placeholder_record)),
            join_record(F.array(*placeholder_record.values())),
        ),
    }
    sheets_df = settle(
        with_sheet(with_search_tags(parsed_df), tags)
        .withColumns(
            {
                name: F.when(is_empty, value).otherwise(F.col(name))
                for name, value in placeholder_cols.items()
            }
        )
        .withColumns(
            {
                "path": sanitize_path(F.concat(path_stem, F.lit(".csv"))),
                "note": F.when(is_empty, NO_DATA_NOTE),
            }
        )
        .select("page_id", "output_name", "path", "note", *_SHEET_COLUMNS, "html")
    )
    html_path = F.regexp_replace("path", r"[^/]+\z", "page.html")
    run_concurrently(
        parsed_df.sparkSession,
        lambda: write_files(sheets_df, output_dir, "path", _append_newline("csv")),
        lambda: write_files(
            sheets_df.filter(F.isnotnull("html")), output_dir, html_path, "html"
        ),
    )
    return sheets_df.drop("html")


def with_sheet(
    parsed_df: DataFrame, tags: Sequence[tuple[str, Column]] = ()
) -> DataFrame:
    """Serialize each page's ``tables`` to one ``csv`` string and add its ``row_count`` and ``column_count``.

    Tables are unioned by column name, with columns in order of first appearance. ``tags`` are (title, value) pairs
    appended to every row. Columns are keyed by name and occurrence, so duplicate names never collide.
    """
    source_key = F.struct(
        F.lit(SOURCE_COLUMN).alias("name"), F.lit(-1).alias("occurrence")
    )
    tag_titles = F.array(*(F.lit(title) for title, _ in tags))
    tag_values = F.array(*(value for _, value in tags))

    def build_column_keys(names: Column) -> Column:
        column_keys = F.zip_with(
            names,
            occurrences(names),
            lambda name, n: F.struct(name.alias("name"), n.alias("occurrence")),
        )
        return F.concat(column_keys, F.array(source_key))

    def serialize_table(table: Column, column_keys: Column) -> Column:
        def serialize_rows(positions: Column) -> Column:
            def get_field(cells: Column, position: Column) -> Column:
                is_source = position == F.array_size(table["names"])
                return F.when(
                    is_source, table["source_table_idx"].cast("string")
                ).otherwise(F.get(cells, position))

            def serialize_row(cells: Column) -> Column:
                return join_record(
                    F.concat(
                        F.transform(positions, lambda i: get_field(cells, i)),
                        tag_values,
                    )
                )

            return F.transform(table["rows"], serialize_row)

        return bind(
            F.transform("columns", lambda key: index_of(column_keys, key)),
            serialize_rows,
        )

    header = join_record(suffix_duplicate_names(F.concat("columns.name", tag_titles)))
    sheet_cols = {
        "row_count": F.array_size(F.flatten("tables.rows")),
        "column_count": F.array_size("columns") + len(tags),
        "csv": F.concat_ws(
            "\n",
            header,
            F.flatten(F.zip_with("tables", "own_columns", serialize_table)),
        ),
    }
    return (
        parsed_df.withColumn(
            "own_columns", evaluate_once(F.transform("tables.names", build_column_keys))
        )
        .withColumn(
            "columns", evaluate_once(F.array_distinct(F.flatten("own_columns")))
        )
        .withColumns(sheet_cols)
        .drop("own_columns", "columns")
    )


def _append_newline(text_col: str) -> Column:
    return F.concat(text_col, F.lit("\n"))

"""Parse the HTML tables of result pages into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import bind, evaluate_once, drop_first
from visatide.functions.fetches import is_successful
from visatide.functions.html_tables import parse_table_cells, parse_table_grids
from visatide.functions.names import (
    build_column_names,
    suffix_duplicate_names,
    sanitize_name,
)
from visatide.functions.text import blank_to_null

SEARCH_PARAMETERS = ("occupation", "point", "nominated_state")

# Note stored in the placeholder record for a page with no data rows.
NO_DATA_NOTE = "No HTML tables found; saved raw HTML for inspection"

_COLUMNS_PER_STEP = 1 << 16


def table_rows(pages: DataFrame) -> DataFrame:
    """Return one row per ``tr`` with its cell text, flagging each table's first row as the header."""
    rows_df = _explode_tables(pages, parse_table_cells("html")).select(
        "*", F.posexplode("table").alias("row_idx", "cells")
    )
    return rows_df.selectExpr(
        "page_id", "table_idx", "row_idx", "row_idx = 0 AS is_header", "cells"
    )


def grids(pages: DataFrame) -> DataFrame:
    """Return one row per table with the ``rows`` or ``failure`` from ``parse_table_grids``."""
    return _explode_tables(pages, parse_table_grids("html")).select(
        "page_id", "table_idx", "table.*"
    )


def explode_grid_positions(grids_df: DataFrame) -> DataFrame:
    """Explode ``grids`` output to one row per covered position, expanding spans in two steps to bound array size."""
    rows_df = grids_df.select(
        "page_id",
        "table_idx",
        F.posexplode("rows.stretches").alias("row_idx", "stretches"),
    )
    chunk_end = F.col("first") + F.least(
        F.col("right") - F.col("first"), F.lit(_COLUMNS_PER_STEP - 1)
    )
    is_copy = (F.col("is_copy") | (F.col("col_idx") > F.col("left"))).alias("is_copy")
    return (
        rows_df.select("page_id", "table_idx", "row_idx", F.inline("stretches"))
        .withColumn(
            "first", F.explode(F.sequence("left", "right", F.lit(_COLUMNS_PER_STEP)))
        )
        .withColumn("col_idx", F.explode(F.sequence("first", chunk_end)))
        .select("page_id", "table_idx", "row_idx", "col_idx", "value", is_copy)
    )


def with_data_tables(pages: DataFrame) -> DataFrame:
    """Add each successfully fetched page's non-empty ``tables`` as ``struct(source_table_idx, names, rows)``.

    ``html`` is retained only for pages with no data tables, so that they can be inspected.
    """

    def parse_table(table: Column, index: Column) -> Column:
        def build_table_struct(rows: Column) -> Column:
            header = F.get(table, 0)
            width = F.greatest(
                F.array_size(header), F.array_max(F.transform(rows, F.array_size))
            )
            names = suffix_duplicate_names(build_column_names(header, width))
            return F.struct(
                index.alias("source_table_idx"),
                names.alias("names"),
                rows.alias("rows"),
            )

        return bind(
            F.filter(drop_first(table), lambda cells: F.array_max(cells) != ""),
            build_table_struct,
        )

    tables = F.filter(
        F.transform(parse_table_cells("html"), parse_table),
        lambda table: F.array_size(table["rows"]) > 0,
    )
    parsed_df = pages.filter(is_successful()).withColumn(
        "tables", evaluate_once(tables)
    )
    return parsed_df.withColumn(
        "html", F.when(F.array_size("tables") == 0, F.col("html"))
    )


def explode_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode each page's data rows, numbered by ``row_no``. A page with no data yields one row of nulls."""

    def build_row_structs(table: Column) -> Column:
        table_fields = (
            table["source_table_idx"].alias("source_table_idx"),
            table["names"].alias("names"),
        )
        return F.transform(
            table["rows"], lambda cells: F.struct(*table_fields, cells.alias("cells"))
        )

    exploded_rows = F.posexplode_outer(
        F.flatten(F.transform("tables", build_row_structs))
    ).alias("row_no", "row")
    return parsed_df.select("*", exploded_rows).select(
        *parsed_df.drop("tables").columns, "row_no", "row.*"
    )


def explode_data_cells(parsed_df: DataFrame) -> DataFrame:
    """Unpivot data rows to one row per cell, so that tables with different columns share a schema."""
    cells_df = explode_data_rows(parsed_df).select(
        "*", F.posexplode("names").alias("col_idx", "column_name")
    )
    value = F.get("cells", "col_idx").alias("value")
    return cells_df.select(
        "page_id", "source_table_idx", "row_no", "col_idx", "column_name", value
    )


def with_search_tags(pages: DataFrame) -> DataFrame:
    """Trim the search parameters and add an ``output_name`` built from them and the fetch timestamp."""
    timestamp = F.translate(
        F.substring(F.col("fetched_at").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")),
        " -:",
        "_",
    )
    output_name = sanitize_name(
        F.concat_ws(
            "_",
            F.lit("eoi"),
            *(F.coalesce(p, F.lit("any")) for p in SEARCH_PARAMETERS),
            timestamp,
        )
    )
    return pages.withColumns(
        {p: blank_to_null(p) for p in SEARCH_PARAMETERS}
    ).withColumn("output_name", output_name)


def build_tagged_rows(parsed_df: DataFrame) -> DataFrame:
    """Tag data rows with the search parameters and output name; a page with no data yields one row with a ``note``."""
    return explode_data_rows(with_search_tags(parsed_df)).select(
        "page_id",
        F.zeroifnull("row_no").alias("row_no"),
        "source_table_idx",
        "cells",
        *SEARCH_PARAMETERS,
        "output_name",
        F.when(F.isnull("cells"), NO_DATA_NOTE).alias("note"),
        "html",
    )


def _explode_tables(pages: DataFrame, tables: Column) -> DataFrame:
    return pages.filter(is_successful()).select(
        "page_id", F.posexplode(tables).alias("table_idx", "table")
    )

"""Clean and align scraped rows, which have ``table_id``, ``row_idx``, ``is_header`` and a ``cells`` array.

Tables can be arbitrarily long, so their rows are never collected. Table-level values are aggregated and attached
to the rows with a salted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import bind, index_of
from visatide.functions.names import build_column_names, unique_column_positions
from visatide.functions.text import empty_to_null, scrub, strip
from visatide.operators.joins import salt_by_id, with_group_totals
from visatide.operators.ordered import OrderedGroups

ROW_KEY = ("table_id", "row_idx")


def clean_cells(df: DataFrame) -> DataFrame:
    """Strip invisible characters and surrounding whitespace, convert blanks to null and count changed cells."""
    cleaned_df = df.withColumn("cleaned", F.transform("cells", _clean_cell))
    change_flags = F.zip_with(
        "cells", "cleaned", lambda before, after: ~before.eqNullSafe(after)
    )
    changed_count = F.zeroifnull(F.array_size(F.array_remove(change_flags, False)))
    return cleaned_df.select(
        *ROW_KEY, F.col("cleaned").alias("cells"), changed_count.alias("changed_cells")
    )


def align_to_table_width(df: DataFrame) -> DataFrame:
    """Drop blank rows and pad the rest to their table's width, generating any missing column names."""
    filtered_df = _coalesce_null_cells(df).filter(F.col("is_header") | _has_content())
    max_row_width = F.max(F.when(~F.col("is_header"), F.array_size("cells")))
    body_df = _get_body_rows(
        filtered_df,
        column_names=build_column_names(
            _last_header_cells(),
            F.greatest(F.array_size(_last_header_cells()), max_row_width),
        ),
    )
    padding = F.array_repeat(
        F.lit(None), F.array_size("column_names") - F.array_size("cells")
    )
    return body_df.select(
        *ROW_KEY, "column_names", F.concat("cells", padding).alias("cells")
    )


def flatten_headers(df: DataFrame) -> DataFrame:
    """Name columns from the last header row and drop duplicate columns. Tables without a header are skipped."""

    def build_layout(names: Column) -> Column:
        unique_positions = unique_column_positions(names)
        return F.transform(
            unique_positions,
            lambda i: F.struct(i.alias("idx"), F.get(names, i).alias("name")),
        )

    names = F.transform(
        _last_header_cells(), lambda cell: F.coalesce(scrub(cell), F.lit(""))
    )
    body_df = _get_body_rows(
        _coalesce_null_cells(df), layout=bind(names, build_layout)
    ).filter(F.isnotnull("layout"))
    cells = F.transform("layout.idx", lambda i: F.get("cells", i))
    return body_df.select(
        *ROW_KEY, F.col("layout.name").alias("column_names"), cells.alias("cells")
    )


def forward_fill_column(df: DataFrame, title: str, output_col: str) -> DataFrame:
    """Forward-fill blanks in the column headed ``title`` within each table and return it as ``output_col``."""
    body_df = _get_body_rows(
        _coalesce_null_cells(df),
        idx=index_of(F.transform(_last_header_cells(), _clean_cell), title),
    ).filter(F.isnotnull("idx"))
    values_df = body_df.select(
        *ROW_KEY, _clean_cell(F.get("cells", "idx")).alias("own")
    )
    filled_df = OrderedGroups.by_position(
        values_df, ["table_id"], "row_idx"
    ).with_last_before("above", F.col("own"))
    was_filled = F.isnull("own") & F.isnotnull("above")
    return filled_df.select(
        *ROW_KEY,
        F.coalesce("own", "above").alias(output_col),
        was_filled.alias("was_filled"),
    )


def compute_table_shapes(df: DataFrame) -> DataFrame:
    """Count each table's columns and its header, data, blank and short rows."""
    counts_by_length_df = (
        _coalesce_null_cells(df)
        .withColumn("is_data", ~F.col("is_header") & _has_content())
        .groupBy(
            "table_id",
            F.when(F.col("is_header") | F.col("is_data"), F.array_size("cells")).alias(
                "length"
            ),
        )
        .agg(
            F.count_if("is_header").alias("headers"),
            F.count_if("is_data").alias("data"),
            F.count("*").alias("all_rows"),
        )
    )
    return counts_by_length_df.groupBy("table_id").agg(
        F.sum("headers").alias("header_rows"),
        F.sum("data").alias("data_rows"),
        F.expr("sum(all_rows - headers - data)").alias("blank_rows"),
        F.zeroifnull(F.max("length")).alias("column_count"),
        (F.sum("data") - F.zeroifnull(F.max_by("data", "length"))).alias("short_rows"),
    )


def get_header_titles(df: DataFrame) -> DataFrame:
    """Return the distinct ``title`` values across the last header rows of all tables."""
    headers_df = (
        _coalesce_null_cells(df)
        .filter("is_header")
        .groupBy("table_id")
        .agg(F.transform(_last_header_cells(), scrub).alias("all"))
    )
    return headers_df.select(F.explode("all").alias("title")).dropna().distinct()


def get_rows_with_titles(df: DataFrame) -> DataFrame:
    """Return each non-header row with its table's ``titles``, or an empty array if the table has no header."""
    titles = F.coalesce(F.transform(_last_header_cells(), scrub), F.array())
    return _get_body_rows(_coalesce_null_cells(df), titles=titles).select(
        *ROW_KEY, "titles", "cells"
    )


def _clean_cell(cell: Column) -> Column:
    return empty_to_null(scrub(cell))


def _coalesce_null_cells(df: DataFrame) -> DataFrame:
    return df.withColumn("cells", F.coalesce("cells", F.array()))


def _has_content() -> Column:
    return strip(F.concat_ws("", "cells")) != ""


def _last_header_cells() -> Column:
    """Return an aggregate expression for the cells of a table's last header row, or null if it has no header."""
    return F.max_by("cells", F.when(F.col("is_header"), F.col("row_idx")))


def _get_body_rows(df: DataFrame, **table_aggs: Column) -> DataFrame:
    return with_group_totals(
        df, ["table_id"], salt_by_id("row_idx"), **table_aggs
    ).filter("NOT is_header")

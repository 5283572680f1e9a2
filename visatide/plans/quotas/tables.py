"""Extract the main table from each quota page.

The national and state extractions return one row per page: ``PAGE_COLUMNS``, the ``names`` and ``body`` arrays,
and a ``failure`` reason if there is no table. Each table is contained in a single page, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import (
    evaluate_once,
    drop_first,
    fill_forward,
    index_of,
    size_or_zero,
)
from visatide.functions.fetches import is_successful_with_content, is_successful
from visatide.functions.html_tables import (
    expand_row,
    get_expansion_error,
    parse_table_grids,
)
from visatide.functions.json_values import member, with_json_document
from visatide.functions.markup import extract_input_value
from visatide.functions.names import (
    build_column_names,
    suffix_duplicate_names,
    unique_column_positions,
)
from visatide.functions.text import drop_zero_width, empty_to_null, scrub

# ID of the hidden form field that holds a national page's content.
CONTENT_FIELD_ID = "ctl00_PlaceHolderMain_PageSchemaHiddenField_Input"

# This column's cells are merged vertically, so most of its values are blank.
STREAM_COLUMN = "Visa Stream"

PAGE_COLUMNS = ("page_id", "run_id", "fetched_at")


def extract_hidden_content(pages: DataFrame) -> DataFrame:
    """Parse the JSON in each page's hidden form field, adding ``outcome``, ``item_count`` and ``content_html``."""
    items = member("document", "content", "array<struct<block: string>>")
    is_valid_json = F.isnotnull("document")
    return (
        with_json_document(
            pages.withColumn("field", extract_input_value("html", CONTENT_FIELD_ID)),
            F.col("field"),
        )
        .withColumn("blocks", items["block"])
        .withColumns(
            {
                "outcome": F.when(F.isnull("field"), "no_field")
                .when(is_valid_json, "ok")
                .otherwise("bad_json"),
                "item_count": F.when(is_valid_json, size_or_zero("blocks")),
                "content_html": F.when(is_valid_json, F.concat_ws("", "blocks")),
            }
        )
        .drop("field", "document", "blocks")
    )


def national_tables(
    pages: DataFrame, clean: Callable[[Column], Column] = drop_zero_width
) -> DataFrame:
    """Extract each national page's embedded table, dropping duplicate columns and forward-filling the visa stream."""
    content = extract_hidden_content(pages.filter(F.col("page_kind") == "national"))
    failure = F.coalesce(
        _fetch_failure_reason(), F.nullif(F.col("outcome"), F.lit("ok"))
    )
    tables = _extract_first_tables(
        content.withColumn("failure", failure), "content_html", clean
    )
    streams = fill_forward(F.transform("body", lambda row: F.get(row, "stream_idx")))

    def normalize_row(row: Column, row_idx: Column) -> Column:
        return F.transform(
            "kept",
            lambda i: F.when(
                i == F.col("stream_idx"), F.get("streams", row_idx)
            ).otherwise(F.get(row, i)),
        )

    return (
        tables.withColumns(
            {
                "kept": unique_column_positions("names"),
                "stream_idx": index_of("names", STREAM_COLUMN),
            }
        )
        .withColumn("streams", evaluate_once(streams))
        .withColumns(
            {
                "names": F.transform("kept", lambda i: F.get("names", i)),
                "body": F.transform("body", normalize_row),
            }
        )
        .select(*tables.columns)
    )


def state_tables(pages: DataFrame) -> DataFrame:
    """Extract the first table from each state page, adding numeric suffixes to duplicate column names."""
    state_pages = pages.filter(F.col("page_kind") == "state").withColumn(
        "failure", _fetch_failure_reason()
    )
    return _extract_first_tables(state_pages, "html", scrub).withColumn(
        "names", evaluate_once(suffix_duplicate_names(F.col("names")))
    )


def explode_table_cells(tables: DataFrame) -> DataFrame:
    """Return one row per cell. A page with no cells is retained as a row with a null ``col_idx``."""
    return (
        tables.select(
            *PAGE_COLUMNS,
            "failure",
            "names",
            F.posexplode_outer("body").alias("row_idx", "row"),
        )
        .select(
            "*",
            F.posexplode_outer(F.when(F.isnotnull("row"), F.col("names"))).alias(
                "col_idx", "column_name"
            ),
        )
        .select(
            *PAGE_COLUMNS,
            "failure",
            "row_idx",
            "col_idx",
            "column_name",
            F.get("row", "col_idx").alias("value"),
        )
    )


def _fetch_failure_reason() -> Column:
    return F.when(~is_successful(), "fetch_failed").when(
        ~is_successful_with_content("html"), "no_html"
    )


def _extract_first_tables(
    pages: DataFrame, html_col: str, clean: Callable[[Column], Column]
) -> DataFrame:
    """Parse each page's first table. Leading ``th``-only rows are headers; the last non-empty one names the columns."""
    grid = F.get(parse_table_grids(F.when(F.isnull("failure"), F.col(html_col))), 0)
    failure = F.coalesce(
        "failure",
        F.when(F.isnull("grid"), "no_table"),
        get_expansion_error(F.col("grid")),
    )
    values = F.transform(
        "grid.rows.stretches",
        lambda row: expand_row(row, lambda cell: empty_to_null(clean(cell))),
    )
    header_flags = F.col("grid.rows.only_th")
    leading_flags = F.slice(
        header_flags,
        1,
        F.coalesce(index_of(header_flags, F.lit(False)), F.array_size(header_flags)),
    )
    header_count = F.zeroifnull(
        F.array_max(
            F.transform(leading_flags, lambda is_header, i: F.when(is_header, i + 1))
        )
    )
    width = F.array_max(F.transform("values", F.array_size))
    table_struct = F.struct(
        build_column_names(F.get("values", F.col("header_count") - 1), width).alias(
            "names"
        ),
        drop_first("values", F.col("header_count")).alias("body"),
    )
    return (
        pages.withColumn("grid", evaluate_once(grid))
        .withColumn("failure", failure)
        .withColumns(
            {
                "values": F.when(F.isnull("failure"), values),
                "header_count": header_count,
            }
        )
        .select(*PAGE_COLUMNS, "failure", F.inline(F.array(table_struct)))
    )

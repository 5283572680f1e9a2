"""Parse HTML tables into nested arrays that can be exploded."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from visatide.functions import table_layout

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(table_layout)

# Spark stores each row in contiguous memory, so a table expanded within a single row must stay below this size.
_MAX_ROW_BYTES = 1 << 27

_CELL_RANGE = pa.struct(
    [
        ("left", pa.int32()),
        ("right", pa.int32()),
        ("value", pa.string()),
        ("is_copy", pa.bool_()),
    ]
)
_GRID_ROW = pa.struct([("only_th", pa.bool_()), ("stretches", pa.list_(_CELL_RANGE))])
_GRID = pa.struct([("rows", pa.list_(_GRID_ROW)), ("failure", pa.string())])


def parse_table_cells(html: Column | str) -> Column:
    """Parse HTML into nested arrays of tables, rows and cell text; spans are ignored and rows are not padded."""
    return _parse_tables(html, table_layout.cell_texts, pa.list_(pa.list_(pa.string())))


def parse_table_grids(html: Column | str) -> Column:
    """Parse each table into ``struct(rows, failure)``; only ``failure`` is set if a column index overflows int32.

    Each row has an ``only_th`` flag (null if it has no cells) and ordered cell ranges in ``stretches``. A range
    holds the columns ``left`` to ``right`` covered by one cell, the cell's ``value``, and ``is_copy``, which is
    true if the leftmost column repeats the value of a merged cell.
    """
    return _parse_tables(html, table_layout.grid, _GRID)


def expand_row(
    cell_ranges: Column, clean_fn: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Expand a row's cell ranges to one value per column, with null for columns that no cell covers."""

    def expand_range(cell_range: Column, i: Column) -> Column:
        gap = cell_range["left"] - F.coalesce(
            F.get(cell_ranges, i - 1)["right"] + 1, F.lit(0)
        )
        values = F.array_repeat(
            clean_fn(cell_range["value"]), cell_range["right"] - cell_range["left"] + 1
        )
        return F.concat(F.array_repeat(F.lit(None).cast("string"), gap), values)

    return F.flatten(F.transform(cell_ranges, expand_range))


def grid_width(grid: Column) -> Column:
    """Return the number of columns in a table's widest row."""
    return F.zeroifnull(
        F.array_max(F.flatten(grid["rows"]["stretches"])["right"]).cast("long") + 1
    )


def get_expansion_error(grid: Column) -> Column:
    """Return the reason ``expand_row`` cannot be applied to all rows of a table, or null if it can."""

    def add_text_bytes(acc: Column, cell_range: Column) -> Column:
        return acc + (cell_range["right"] - cell_range["left"] + 1.0) * F.zeroifnull(
            F.octet_length(cell_range["value"])
        )

    size = F.aggregate(
        F.flatten(grid["rows"]["stretches"]),
        16.0 * grid_width(grid) * F.size(grid["rows"]),
        add_text_bytes,
    )
    return F.coalesce(grid["failure"], F.when(size > _MAX_ROW_BYTES, "table_too_large"))


def _parse_tables(
    html: Column | str,
    layout_fn: Callable[[table_layout.Table], Any],
    table_type: pa.DataType,
) -> Column:
    page_type = pa.list_(table_type)
    find_tables = table_layout.find_tables

    def parse_pages(pages: pa.Array) -> pa.Array:
        parsed = (
            [layout_fn(table) for table in find_tables(page.as_py() or "")]
            for page in pages
        )
        return pa.array(parsed, page_type, size=len(pages))

    return F.arrow_udf(parse_pages, from_arrow_type(page_type))(html)

"""Tests for scraping HTML tables and repairing ragged rows."""

import csv
import io
from itertools import chain, zip_longest
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.support import (
    SourceTables,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_tuples,
)
from visatide.catalog import get_jobs, get_sql_statement
from visatide.functions.text import WHITE_SPACE, ZERO_WIDTH_SPACE
from visatide.operators.ordered import ROWS_PER_BLOCK
from visatide.plans.scrape import queries
from visatide.plans.scrape.pages import NO_DATA_NOTE
from visatide.plans.scrape.sheets import SOURCE_COLUMN

# Synthetic test data with intentionally malformed HTML.
INNER_TABLE = "<table><tr><td>i</td></tr><tr><td>in</td></tr></table>"
EDGE_CASE_PAGES = [
    "<TABLE><TR><TH>a<TH>a<TH><TR><TD> 1 <b> x </b>&nbsp;<TR><TD>2<TD>&lt;td&gt;<TD>4<TD>5</TABLE>",
    f"<table><tr><td>h</td></tr><tr><td>out {INNER_TABLE} side</td></tr></table>",
    "<!-- <table><tr><td>no --><script>'<table><tr><td>no'</script><table></table><table><tr><tr><td>late",
    "<a title='<table>'>x</a><table><tr><th>h<tr><td> <td>&#160;<tr><td>&#8203;</table></table><tr><td>stray",
    (
        "<table><tr><td>a<td rowspan=3>b<tr><td colspan='3' rowspan=\"9\">c<td>d"
        "<tr><tr><td colspan=0>e<td rowspan=x>f</table>"
    ),
    '<table><tr><th>q<tr><td>say "a,b"\r\nnext\rline\\<td><td>null</table>',
    "<table><tr><th>header only</th></tr></table>",
    "no tables",
    "",
    None,
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    pages = [
        {"html": html, "occupation": " a/b\\c d\xa0", "point": "\t"}
        for html in EDGE_CASE_PAGES
    ]
    failed_pages = [
        {"html": EDGE_CASE_PAGES[0], "http_status": status} for status in (500, None)
    ]
    return SourceTables(tmp_path_factory.mktemp("scrape") / "tables").put(
        "result_pages", pages + failed_pages
    )


def read_parsed_pages(data_dir):
    pages = read_rows(data_dir, "result_pages")
    return [
        (page, by_hand.ParsedPage(page["html"]).tables)
        for page in pages
        if page["http_status"] == 200
    ]


def extract_data_rows(tables):
    rows = []
    for table_idx, table in enumerate(tables):
        header, *body = by_hand.texts(table) or [[]]
        body = [cells for cells in body if any(cells)]
        width = max(map(len, [header, *body]))
        columns = by_hand.deduplicate_names(
            header + [f"col_{i}" for i in range(len(header), width)]
        )
        rows += [(table_idx, columns, cells) for cells in body]
    return rows


def test_html_tables_are_parsed_into_rows(spark, data_dir):
    expected = [
        (page["page_id"], table_idx, row_idx, row_idx == 0, cells)
        for page, tables in read_parsed_pages(data_dir)
        for table_idx, table in enumerate(tables)
        for row_idx, cells in enumerate(by_hand.texts(table))
    ]
    assert_same_rows(queries.html_tables(spark, data_dir), expected)


def test_table_grid_expands_merged_cells(spark, data_dir):
    expected = [
        (page["page_id"], table_idx, *position, *cell)
        for page, tables in read_parsed_pages(data_dir)
        for table_idx, table in enumerate(tables)
        for position, cell in by_hand.build_cell_grid(table).items()
    ]
    assert_same_rows(queries.html_table_grid(spark, data_dir), expected)


def test_long_format_cells_round_trip_through_csv(spark, data_dir):
    expected = [
        (
            page["page_id"],
            table_idx,
            row_no,
            col_idx,
            name,
            cells[col_idx] if col_idx < len(cells) else None,
        )
        for page, tables in read_parsed_pages(data_dir)
        for row_no, (table_idx, columns, cells) in enumerate(extract_data_rows(tables))
        for col_idx, name in enumerate(columns)
    ]
    assert_same_rows(queries.table_scrape(spark, data_dir), expected)


def test_rows_are_tagged_with_search_terms(spark, data_dir):
    expected = []
    for page, tables in read_parsed_pages(data_dir):
        terms = [
            (page[name] or "").strip(WHITE_SPACE) or None
            for name in ("occupation", "point", "nominated_state")
        ]
        name = "_".join(
            [
                "eoi",
                *(term or "any" for term in terms),
                f"{page['fetched_at']:%Y%m%d_%H%M%S}",
            ]
        )
        tags = (*terms, name.replace("/", "-").replace("\\", "-").replace(" ", "_"))
        rows = [
            (page["page_id"], row_no, table_idx, cells, *tags, None)
            for row_no, (table_idx, _, cells) in enumerate(extract_data_rows(tables))
        ]
        if page["html"] is not None:
            expected += rows or [(page["page_id"], 0, None, None, *tags, NO_DATA_NOTE)]
    assert_same_rows(queries.tagged_table_scrape(spark, data_dir), expected)


def test_spreadsheet_unions_tables_by_column_name(spark, data_dir):
    expected = []
    for page, tables in read_parsed_pages(data_dir):
        rows = [
            {**dict(zip_longest(columns, cells)), SOURCE_COLUMN: table_idx}
            for table_idx, columns, cells in extract_data_rows(tables)
        ]
        if rows:
            buffer = io.StringIO()
            writer = csv.DictWriter(
                buffer, list(dict.fromkeys(chain(*rows))), lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(rows)
            expected.append(
                (
                    page["page_id"],
                    len(rows),
                    len(writer.fieldnames),
                    buffer.getvalue().removesuffix("\n"),
                )
            )
    assert_same_rows(queries.page_spreadsheets(spark, data_dir), expected)


def test_each_spreadsheet_is_written_to_a_single_file(spark, tables, out):
    html = "<table><tr><th>a<th>b<tr><td>1<td>2</table><table><tr><th>c<th>a<tr><td>3,0<td>4</table>"
    tables.put("result_pages", [{"html": html}, {"html": "<p>loading"}])
    for _ in range(2):
        queries.page_spreadsheets(spark, tables.path, out)
    files = {
        file.name: file.read_text() for file in Path(out).rglob("*") if file.is_file()
    }
    assert files == {"1.csv": 'a,b,_source_table_idx,c\n1,2,0,\n4,,1,"3,0"\n'}


def test_duplicate_column_names_preserve_all_values(spark, tables):
    tables.put(
        "result_pages",
        [
            {
                "html": f"<table><tr><th>a<th>a<th>a.1<th>{SOURCE_COLUMN}<tr><td>1<td>2<td>3<td>4"
            }
        ],
    )
    expected_csv = f"a,a.1,a.1.1,{SOURCE_COLUMN},{SOURCE_COLUMN}.1\n1,2,3,4,0"
    assert collect_tuples(queries.page_spreadsheets(spark, tables.path)) == [
        (1, 1, 5, expected_csv)
    ]


def test_search_spreadsheets_write_tagged_or_fallback_csv(spark, tables, out):
    search_terms = {"occupation": " a/b, c", "point": "", "nominated_state": "VIC"}
    tables.put(
        "result_pages",
        [search_terms | {"html": html} for html in (INNER_TABLE, "<p>loading", None)],
    )
    paths = dict(
        collect_tuples(
            queries.search_spreadsheets(spark, tables.path, out).select(
                "page_id", "path"
            )
        )
    )
    result_path, fallback_path = (
        Path(out, "search_spreadsheets", paths.pop(page_id)) for page_id in (1, 2)
    )

    assert (
        not paths
        and result_path.name
        == fallback_path.name
        == "eoi_a-b,_c_any_VIC_20260301_120000.csv"
    )
    tag_header = "occupation,point,nominated_state"
    tag_values = '"a/b, c",,VIC'
    assert (
        result_path.read_text()
        == f"i,{SOURCE_COLUMN},{tag_header}\nin,0,{tag_values}\n"
    )
    assert (
        fallback_path.read_text()
        == f"html_saved_to,note,{tag_header}\npage.html,{NO_DATA_NOTE},{tag_values}\n"
    )
    assert fallback_path.with_name("page.html").read_text() == "<p>loading"


def test_pages_without_data_reference_saved_html(spark, tables, out):
    tables.put(
        "result_pages",
        [{"html": "<p>loading"}, {"html": "<table><tr><th>a<th>b<tr><td>1</table>"}],
    )
    queries.table_scrape(spark, tables.path, out)
    records = {
        row.page_id: row
        for row in spark.read.csv(f"{out}/pages", header=True).collect()
    }
    assert (records["2"].rows_saved, records["2"].columns_saved, records["2"].note) == (
        "1",
        "2",
        None,
    )
    assert collect_tuples(spark.read.parquet(records["1"].html_saved_to)) == [
        (1, "<p>loading")
    ]

    queries.tagged_table_scrape(spark, tables.path, out)
    quarantine_df = spark.read.parquet(f"{out}/tagged_rows/verdict=quarantined")
    assert collect_tuples(quarantine_df.select("page_id", "html")) == [
        (1, "<p>loading")
    ]


def test_saved_pages_are_read_from_a_folder(spark, tmp_path):
    (tmp_path / "search.HTML").write_text(INNER_TABLE, encoding="utf-8")
    (tmp_path / "notes.txt").write_text(INNER_TABLE, encoding="utf-8")
    cells_df = queries.table_scrape(spark, "", html_folder=str(tmp_path))
    assert collect_tuples(cells_df.select("column_name", "value")) == [("i", "in")]


def test_table_grid_expands_large_colspans_and_reports_oversized_ones(
    spark, tables, out
):
    spans = ["1200", "70000", "9" * 5000, str(2**31)]
    pages = [
        {"html": f"<table><tr><td colspan={span} rowspan={'9' * 30}>x<td>y</table>"}
        for span in spans
    ]
    grid_df = queries.html_table_grid(spark, tables.put("result_pages", pages), out)
    assert_same_rows(
        grid_df.select("page_id", "col_idx").distinct().groupBy("page_id").count(),
        [(1, 1201), (2, 70001)],
    )
    original_cells_df = grid_df.filter("NOT is_copy").select(
        "page_id", "col_idx", "value"
    )
    assert_same_rows(
        original_cells_df, [(1, 0, "x"), (1, 1200, "y"), (2, 0, "x"), (2, 70000, "y")]
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/failed_tables"),
        [(3, 0, "span_too_wide"), (4, 0, "span_too_wide")],
    )


def make_table_rows(table_id, *rows, headers=1, step=1):
    return [
        {
            "table_id": table_id,
            "row_idx": i * step,
            "is_header": i < headers,
            "cells": cells,
        }
        for i, cells in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "name",
    [name for name in get_jobs() if "scraped_rows" in (get_sql_statement(name) or "")],
)
def test_ragged_rows_are_repaired(spark, tables, name):
    edge_case_header = [
        f" Visa\xa0Stream{ZERO_WIDTH_SPACE}",
        None,
        "",
        "State",
        "state",
        "State.1",
    ]
    blank_rows = [None, [" ", "\xa0"], [ZERO_WIDTH_SPACE]]
    rows = [
        *make_table_rows(
            1, ["wide", "top", "", "", "", "", ""], edge_case_header, headers=2
        ),
        *make_table_rows(
            2,
            ["Points", "Visa Stream", "Points"],
            ["1"],
            ["2", "Kin", "3", "4"],
            *blank_rows,
        ),
        *make_table_rows(3, ["a", None], [], headers=0),
        *make_table_rows(4, None, ["x"]),
        *make_table_rows(
            5,
            ["Visa Stream"],
            ["Trade"],
            *[[""]] * 5,
            ["Kin"],
            [None],
            step=ROWS_PER_BLOCK * 3 // 4,
        ),
        {"table_id": 1, "row_idx": 7, "cells": ["Trade", "b", "c", "VIC", "vic"]},
    ]
    assert_matches_sql(spark, tables.put("scraped_rows", rows[::-1]), name)


def test_outer_concat_preserves_all_columns_of_wide_tables(spark, tables, out):
    titles = [
        "a",
        "A",
        "",
        "x.y `z`",
        "table_id",
        "State",
        *(f"name {n}" for n in range(514)),
    ]
    tables.put(
        "scraped_rows",
        make_table_rows(1, titles, [f"under {title}" for title in titles])
        + make_table_rows(2, ["A"], ["5"]),
    )
    result_df = queries.outer_concat(spark, tables.path, out)
    assert_same_rows(
        result_df.select("table_id", "state"), [(1, "under State"), (2, None)]
    )

    stored_values = {}
    for partition_dir in Path(out, "stacked_tables", "names").glob("column_group=*"):
        rows = pq.read_table(
            Path(out, "stacked_tables", "columns", partition_dir.name)
        ).to_pylist()
        for mapping in pq.read_table(partition_dir).to_pylist():
            stored_values |= {
                (row["table_id"], mapping["title"]): row[mapping["column_name"]]
                for row in rows
            }
    expected = {(1, title): f"under {title}" for title in titles} | {(2, "A"): "5"}
    assert {key: value for key, value in stored_values.items() if value} == expected

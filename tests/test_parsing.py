"""Fuzz tests comparing the text, HTML and CSV parsing expressions with the standard library."""

import csv
import random

from pyspark.sql import functions as F

from tests import by_hand
from tests.support import assert_same_rows
from visatide.functions.delimited import join_record, split_record
from visatide.functions.html_tables import (
    expand_row,
    parse_table_cells,
    parse_table_grids,
)
from visatide.functions.markup import extract_page_text
from visatide.functions.text import WHITE_SPACE, ZERO_WIDTH_SPACE, strip, strip_column

# Synthetic markup fragments, concatenated in random order to build fuzz inputs.
MARKUP_FRAGMENTS = [
    *(
        "<table>",
        "</table>",
        "<TR>",
        "</tr>",
        "<td>",
        "<td colspan=2>",
        "</TD>",
        "<th title='a > b'>",
        "</tbody>",
    ),
    *(
        "<table><tr><td>",
        "<tr><td>",
        "<b>",
        "</b>",
        "<br/>",
        '<a href="?a=1&b=<td>">',
        "<!-- <td> -->",
    ),
    *(
        "<script>'</p><td>'</script>",
        "<style>a > b {}</style>",
        "<template>",
        "</template>",
        "</TEMPLATE>",
    ),
    *(
        "Open",
        " ",
        "\n",
        "\xa0",
        "1 < 2 ",
        "a > b",
        "&amp;",
        "&amp;lt;",
        "&nbsp;",
        "&#8203;",
        "&Eacute;",
        "!",
    ),
]


def generate_fuzz_strings(fragments, count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return sorted(
        {
            "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
            for _ in range(count)
        }
    )


def make_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_extract_page_text_matches_reference_on_fuzzed_markup(spark):
    pages = generate_fuzz_strings(MARKUP_FRAGMENTS, 3000, 25)
    expected = [(html, by_hand.ParsedPage(html).text.lower()) for html in pages]
    assert_same_rows(
        make_text_df(spark, pages).select(
            "text", extract_page_text("text").alias("visible")
        ),
        expected,
    )


def test_parse_table_cells_matches_reference_on_fuzzed_markup(spark):
    pages = generate_fuzz_strings(MARKUP_FRAGMENTS, 3000, 40)
    expected = [
        (html, [by_hand.texts(table) for table in by_hand.ParsedPage(html).tables])
        for html in pages
    ]
    assert_same_rows(
        make_text_df(spark, pages).select(
            "text", parse_table_cells("text").alias("tables")
        ),
        expected,
    )


def test_parse_table_grids_matches_reference_on_fuzzed_spans(spark):
    def build_expected_rows(table):
        grid = by_hand.build_cell_grid(table)
        widths = [
            max((c + 1 for r, c in grid if r == row), default=0)
            for row in range(len(table))
        ]
        return [
            [grid.get((row, c), [None])[0] for c in range(width)]
            for row, width in enumerate(widths)
        ]

    cells = [
        f"<td rowspan={height} colspan={width}>{height}{width}"
        for height in (1, 2, 4)
        for width in (1, 2, 5)
    ]
    pages = [
        f"<table><tr>{body}"
        for body in generate_fuzz_strings([*cells, *["<tr>"] * 5], 2000, 16)
    ]
    rows = F.transform(
        parse_table_grids("text")[0]["rows"]["stretches"],
        lambda spans: expand_row(spans),
    )
    expected = [
        (html, build_expected_rows(by_hand.ParsedPage(html).tables[0]))
        for html in pages
    ]
    assert_same_rows(
        make_text_df(spark, pages).select("text", rows.alias("rows")), expected
    )


def test_decodes_numeric_entities_with_thousands_of_digits(spark):
    pages = [
        f"<table><tr><td>&#{digits};x"
        for digits in ("9" * 5000, "0" * 5000 + "97", "0" * 5000)
    ]
    decoded_df = make_text_df(spark, pages).select(
        extract_page_text("text").alias("text"),
        parse_table_cells("text")[0][0][0].alias("cell"),
    )
    assert_same_rows(
        decoded_df, [(text, text) for text in ("\ufffdx", "ax", "\ufffdx")]
    )


def test_split_record_matches_csv_reader_on_fuzzed_records(spark):
    def parse_fields(record: str) -> list[str] | None:
        first, *rest = csv.reader(
            [record, "a second record, unless a quote is still open"]
        )
        return first if rest else None

    records = generate_fuzz_strings('a,"\\ \xe9', 3000, 9)
    expected = [(record, parse_fields(record)) for record in records]
    assert_same_rows(
        make_text_df(spark, records).select(
            "text", split_record(F.col("text")).alias("fields")
        ),
        expected,
    )


def test_join_and_split_record_round_trip(spark):
    texts = generate_fuzz_strings('a,"\r\n|', 1000, 12)
    round_tripped = F.array_join(
        split_record(join_record(F.split("text", r"\|"))), "|"
    ).alias("again")
    assert_same_rows(
        make_text_df(spark, texts).select("text", round_tripped), zip(texts, texts)
    )


def test_strip_and_strip_column_match_python_strip(spark):
    texts = [
        "",
        *generate_fuzz_strings(
            [*"a!~\x7f\xe9\x00" * 4, *WHITE_SPACE, ZERO_WIDTH_SPACE], 2000, 4
        ),
    ]
    trimmed_df = make_text_df(spark, texts).select(
        "text", strip("text").alias("any"), strip_column("text").alias("column")
    )
    assert_same_rows(
        trimmed_df,
        [(text, text.strip(WHITE_SPACE), text.strip(WHITE_SPACE)) for text in texts],
    )

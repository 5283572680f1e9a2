"""Tests for parsing, validating and merging downloaded CSV extracts."""

from pathlib import Path

import pytest

from tests.support import (
    SourceTables,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    run_sql,
    collect_tuples,
)
from visatide.catalog import get_jobs, get_sql_statement
from visatide.plans.extracts import merge, queries
from visatide.plans.extracts.lines import LINES_PER_BLOCK, EXPORT_HEADERS

HEADER = ",".join(EXPORT_HEADERS)
EOI_EXTRACT_JOBS = [
    name for name in get_jobs() if "eoi_extracts" in (get_sql_statement(name) or "")
]


def make_csv_line(count, occupation="Cook", month="01/2026"):
    return f"{month},190,{occupation},SUBMITTED,75,,{count}"


def make_payload(*lines):
    return "\n".join([HEADER, *lines]) + "\n"


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    # Synthetic downloads with deliberately malformed payloads.
    first_payload = make_payload(
        make_csv_line('"1,204"', '"A, ""B"""'),
        "",
        make_csv_line("<20"),
        make_csv_line(30),
        make_csv_line("", " x "),
        make_csv_line(1, month="13/2026"),
    )
    second_payload = make_payload(
        make_csv_line("<20"),
        make_csv_line("n/a", " x "),
        make_csv_line(5, '5" pipe'),
        make_csv_line('"1,2'),
    )
    ragged_payload = make_payload(
        make_csv_line(1) + ",wide", "01/2026,cut", make_csv_line(2, "a\rb")
    )
    reversed_header = ",".join(f'"{title}"' for title in EXPORT_HEADERS[::-1])
    extracts = [
        {
            "payload": "\N{BYTE ORDER MARK}" + first_payload.replace("\n", "\r\n"),
            "download_uri": "/anonap/a/B.CSV?x=/y",
        },
        {"payload": second_payload, "download_uri": "/ANONAP/a.txt"},
        {
            "payload": HEADER,
            "fetched_at": timestamp_at(-1),
            "occupation": "a/b\\c d\t",
            "download_uri": "",
        },
        {"payload": "<html>", "fetched_at": timestamp_at(1)},
        {
            "payload": f"{reversed_header}\n1234567890,,75,,Cook,190,02/2026",
            "fetched_at": timestamp_at(2),
        },
        {"payload": ragged_payload + "\n", "export_id": 2, "occupation": None},
        {
            "payload": make_payload(make_csv_line(9)),
            "export_id": 2,
            "as_at_month": "02/2026",
            "http_status": 500,
        },
        {"payload": "\n", "export_id": 3, "occupation": ""},
        {
            "payload": f"{HEADER},Points\n{make_csv_line(1)}",
            "export_id": 3,
            "as_at_month": "03/2026",
        },
        {"payload": "", "export_id": 4},
        {"payload": None, "export_id": 4},
    ]
    duplicates = [{**extracts[0], "extract_id": 1}] * 3
    return SourceTables(tmp_path_factory.mktemp("extracts") / "tables").put(
        "eoi_extracts", extracts + duplicates
    )


@pytest.mark.parametrize("name", EOI_EXTRACT_JOBS)
def test_job_matches_sql_on_malformed_downloads(spark, awkward_dir, name):
    assert_matches_sql(spark, awkward_dir, name)


def test_rejects_are_quarantined_with_source_and_reason(spark, tables, out):
    malformed_payload = make_payload(
        make_csv_line(1),
        "",
        "cut",
        make_csv_line(1, month="2026-01"),
        make_csv_line('"1'),
    )
    tables.put(
        "eoi_extracts",
        [
            {"payload": malformed_payload},
            {"payload": "<html>\nsign in"},
            {"payload": None},
        ],
    )
    assert queries.read_extracts(spark, tables.path, out).count() == 1
    quarantine_df = spark.read.parquet(f"{out}/extract_lines/verdict=quarantined")
    assert_same_rows(
        quarantine_df.select("extract_id", "line_no", "reject_reason", "raw"),
        [
            (1, 3, "blank_line", ""),
            (1, 4, "wrong_field_count", "cut"),
            (1, 5, "bad_month", make_csv_line(1, month="2026-01")),
            (1, 6, "unclosed_quote", make_csv_line('"1')),
            (2, None, "bad_header", "<html>\nsign in"),
            (3, None, "empty_payload", None),
        ],
    )


@pytest.mark.parametrize("length", [2 * LINES_PER_BLOCK, 2 * LINES_PER_BLOCK + 2])
def test_line_numbers_are_preserved_across_blocks(spark, tables, length):
    lines = [make_csv_line(n + 2) if n % LINES_PER_BLOCK else "" for n in range(length)]
    tables.put("eoi_extracts", [{"extract_id": 1, "payload": make_payload(*lines)}] * 2)
    lines_df = queries.read_extracts(spark, tables.path).select("line_no", "eoi_count")
    assert_same_rows(lines_df, [(n, n) for n, text in enumerate(lines, 2) if text])


def test_csv_folder_source_matches_table_source(spark, tables, tmp_path):
    payload = make_payload(make_csv_line("<20", "Caf\xe9"), make_csv_line(21))
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "Export.CSV").write_text(payload, encoding="utf-8-sig")
    (tmp_path / "csv" / "notes.txt").write_text(payload, encoding="utf-8")
    table_df = queries.read_extracts(
        spark, tables.put("eoi_extracts", [{"payload": payload}])
    )
    csv_df = queries.read_extracts(spark, "", csv_folder=str(tmp_path / "csv"))
    assert csv_df.dtypes == table_df.dtypes
    assert_same_rows(
        csv_df.drop("extract_id"), collect_tuples(table_df.drop("extract_id"))
    )


def test_merge_preserves_order_and_overwrites_previous_output(spark, tables, out):
    def read_merged_export(export_id):
        export_dir = Path(out, "merged_exports", f"export_id={export_id}")
        return "".join(file.read_text() for file in sorted(export_dir.glob("part-*")))

    tables.put(
        "eoi_extracts",
        [{"payload": "h\nstale"}, {"payload": "h\nother", "export_id": 2}],
    )
    queries.merge_periods(spark, tables.path, out)
    tables.put(
        "eoi_extracts",
        [
            {"payload": f"h\r\n{n}\r\n\r\n", "fetched_at": timestamp_at(n)}
            for n in reversed(range(300))
        ],
    )
    queries.merge_periods(spark, tables.path, out)
    assert read_merged_export(1) == "h\n" + "".join(f"{n}\n\n" for n in range(300))
    assert read_merged_export(2) == "h\nother\n"


def test_small_exports_bypass_spark_writer(spark, tables, out, monkeypatch):
    monkeypatch.setattr(
        merge, "write_texts", lambda *_: pytest.fail("Spark's writer was used")
    )
    tables.put(
        "eoi_extracts",
        [{"payload": f"h\n{n}", "export_id": n} for n in [*range(30), None]],
    )
    for _ in range(2):
        queries.merge_periods(spark, tables.path, out)
        written_df = spark.read.text(f"{out}/merged_exports", wholetext=True)
        assert_same_rows(written_df, [(f"h\n{n}\n", n) for n in [*range(30), None]])


def test_merge_removes_stale_part_files_when_export_shrinks(
    spark, tables, out, monkeypatch
):
    def merge_and_read_parts(download_count):
        rows = [
            {"payload": f"h\n{n}", "fetched_at": timestamp_at(n)}
            for n in range(download_count)
        ]
        other_export = {"payload": f"h\n{download_count}", "export_id": 2}
        queries.merge_periods(
            spark, tables.put("eoi_extracts", [*rows, other_export]), out
        )
        return [
            file.read_text()
            for file in sorted(Path(out, "merged_exports").glob("*/part-*"))
        ]

    monkeypatch.setattr(merge, "LINES_PER_FILE", 3)
    assert merge_and_read_parts(6) == ["h\n0\n1\n", "2\n3\n4\n", "5\n", "h\n6\n"]
    assert merge_and_read_parts(1) == ["h\n0\n", "h\n1\n"]


def test_month_outcome_uses_latest_nonempty_download(spark, tables):
    attempts = [
        {"export_id": 1, "payload": make_payload(make_csv_line(1), "cut")},
        {
            "export_id": 1,
            "payload": make_payload(make_csv_line(1), "", make_csv_line(2)),
        },
        {"export_id": 1, "http_status": 500},
        {"export_id": 1, "http_status": 500, "extract_id": 3},
        {"export_id": 2, "payload": make_payload(make_csv_line(1), "cut")},
        {"export_id": 3, "payload": make_payload()},
        {"export_id": 4, "payload": "<html>"},
        {"export_id": 5, "http_status": None},
    ]
    assert_same_rows(
        queries.export_month_outcomes(spark, tables.put("eoi_extracts", attempts)).drop(
            "as_at_month"
        ),
        [
            (1, 3, 2, 2, 0, "complete", False),
            (2, 1, 5, 1, 1, "partial", True),
            (3, 1, 6, 0, 0, "empty", False),
            (4, 1, 7, 0, 1, "unreadable", True),
            (5, 1, 8, 0, 0, "failed", True),
        ],
    )


def test_month_outcomes_and_count_bounds_have_matching_line_counts(spark, data_dir):
    bounds_sql = get_sql_statement("extract_count_bounds")
    _, expected = run_sql(
        data_dir,
        f"SELECT export_id, as_at_month, sum(line_count) FROM ({bounds_sql}) GROUP BY ALL",
    )
    usable_df = queries.export_month_outcomes(spark, data_dir).filter(
        "outcome IN ('complete', 'partial')"
    )
    assert_same_rows(
        usable_df.select("export_id", "as_at_month", "accepted_lines"), expected
    )

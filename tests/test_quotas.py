"""Tests for visa quota table extraction."""

import csv
import html
import io
import json
from collections import defaultdict
from pathlib import Path

import pytest

from tests import by_hand
from tests.support import (
    SourceTables,
    assert_same_rows,
    timestamp_at,
    run_sql,
    read_rows,
    collect_tuples,
)
from visatide.plans.pool.queries import demand_vs_allocation
from visatide.plans.quotas import extraction, queries
from visatide.plans.quotas.tables import CONTENT_FIELD_ID
from visatide.sources.landed import read_page_files

STATE_HEADER = "<table><tr><th>State<th>Subclass 190 places<th>Subclass&nbsp;491 places"


def national(*blocks, **page):
    value = html.escape(json.dumps({"content": [{"block": block} for block in blocks]}))
    return {
        "page_kind": "national",
        "html": f'<input value="{value}" id="{CONTENT_FIELD_ID}">',
        **page,
    }


def state(markup, **page):
    return {"page_kind": "state", "html": markup, **page}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    # Synthetic pages, deliberately malformed.
    bad_json = ("", "[]", "{} and more", "{&quot;content&quot;: [")
    fields = [
        f"<INPUT ID={CONTENT_FIELD_ID} VALUE='{{\"content\": [{{}}]}}'>",
        f'<!-- <input id="{CONTENT_FIELD_ID}" value="{{}}"> --><input data-id="{CONTENT_FIELD_ID}" value="{{}}">',
        f'<input id="{CONTENT_FIELD_ID}" data-value="{{}}"><input id="{CONTENT_FIELD_ID}" value="{{}}">',
        f'<input title="a > b" id="{CONTENT_FIELD_ID}x" value="["><input id="{CONTENT_FIELD_ID}" value = " {{}} ">',
        *(f'<input id="{CONTENT_FIELD_ID}" value="{text}">' for text in bad_json),
        None,
    ]
    pages = [
        *({"page_kind": "national", "html": field, "run_id": 2} for field in fields),
        national(
            "<table><tr><th colspan=5>Top<tr><th>Visa Stream<th>x<th>x<th>y.1<th><tr><td><td>0<tr><td row",
            None,
            "span=2>A&amp;lt;B<td>1\xa02<tr><td>3<tr><td>&#8203;<tr><td>Kin<td><td><td><td><td>far</table>"
            "<table><tr><td>no",
        ),
        national("<table></table>", run_id=3),
        national("<table><tr><td>refused", http_status=403, run_id=4),
        state(
            f"{STATE_HEADER}<th>State<tr><td>VIC<td>TBC<td>0<tr><td>VIC<td>5<td>6<tr><td>Total<td>5<td>6",
            run_id=3,
        ),
        state(
            f"{STATE_HEADER}<tr><td>VIC<td colspan=2>1,200<tr><td><td>1<td>1<tr><td>Total<td>9",
            fetched_at=timestamp_at(-1),
        ),
        state(
            f"{STATE_HEADER}<tr><td>VIC<td>1,200<td>3,400*", fetched_at=timestamp_at(1)
        ),
        state("<table><tr><th>Subclass 190 places<tr><td>4"),
        state(STATE_HEADER),
        state(
            f"{STATE_HEADER}<tr></tr><tr><td>WA<td colspan=1200>7<td>far",
            fetched_at=timestamp_at(-2),
        ),
        state("<script><table><tr><td>1</script>", run_id=4),
        {"page_kind": "other", "html": STATE_HEADER, "run_id": 5},
    ]
    tables = SourceTables(tmp_path_factory.mktemp("quotas") / "tables")
    records = [
        {},
        {},
        {"eoi_id": 2, "visa_type": "190 or 491"},
        {"eoi_id": 3, "as_at_month": "12/2025"},
    ]
    tables.put("eoi_records", records)
    return tables.put("quota_pages", pages)


def read_quota_tables(data_dir, kind):
    pages = sorted(
        read_rows(data_dir, "quota_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    return [
        (page, *table)
        for page in pages
        if page["page_kind"] == kind and (table := by_hand.parse_quota_table(page))
    ]


def iter_subclass_columns(data_dir):
    for page, column_names, body in read_quota_tables(data_dir, "state"):
        rows = [dict(zip(by_hand.deduplicate_names(column_names), row)) for row in body]
        for subclass in ("190", "491"):
            if (column_name := f"Subclass {subclass} places") in column_names and rows:
                yield page, subclass, [
                    (row.get("State"), by_hand.parse_formatted_int(row[column_name]))
                    for row in rows
                ]


def build_quota_histories(data_dir):
    histories = defaultdict(list)
    for page, subclass, allocations in iter_subclass_columns(data_dir):
        for state_name, places in dict(reversed(allocations)).items():
            if state_name not in (None, "Total") and places is not None:
                histories[state_name, subclass].append(
                    (page["page_id"], page["fetched_at"], places)
                )
    return histories


def test_extracts_hidden_json_content(spark, data_dir):
    pages = [
        page
        for page in read_rows(data_dir, "quota_pages")
        if page["page_kind"] == "national"
    ]
    reachable_pages = filter(by_hand.is_reachable, pages)
    expected = [
        (page["page_id"], *by_hand.parse_hidden_content(page["html"]))
        for page in reachable_pages
    ]
    assert_same_rows(queries.hidden_json_blocks(spark, data_dir), expected)


def test_national_tables_are_flattened_and_forward_filled(spark, data_dir):
    expected = []
    for page, column_names, body in read_quota_tables(data_dir, "national"):
        for col_idx, name in enumerate(column_names):
            value = None
            for row_idx, row in enumerate(
                body
                if column_names.index(name) == col_idx and not name.endswith(".1")
                else []
            ):
                value = row[col_idx] or (value if name == "Visa Stream" else None)
                expected.append((page["page_id"], row_idx, name, value))
    assert_same_rows(queries.national_quotas(spark, data_dir), expected)


def test_state_tables_keep_every_column(spark, data_dir):
    expected = [
        (page["page_id"], row_idx, col_idx, name, row[col_idx])
        for page, column_names, body in read_quota_tables(data_dir, "state")
        for row_idx, row in enumerate(body)
        for col_idx, name in enumerate(by_hand.deduplicate_names(column_names))
    ]
    assert_same_rows(queries.state_allocations(spark, data_dir), expected)


def test_latest_non_empty_tables_are_exported_as_csv(spark, data_dir, out):
    spreadsheets_df = queries.quota_spreadsheets(spark, data_dir, out)
    expected = []
    for kind in ("national", "state"):
        page = [page for page, _, body in read_quota_tables(data_dir, kind) if body][-1]
        extract = (
            queries.national_quotas if kind == "national" else queries.state_allocations
        )
        cells_df = (
            extract(spark, data_dir)
            .filter(f"page_id = {page['page_id']}")
            .select("row_idx", "column_name", "value")
        )
        (file,) = Path(out, "spreadsheets", f"page_kind={kind}").glob("part-*")
        text = file.read_text(encoding="utf-8")
        rows = list(csv.DictReader(io.StringIO(text)))
        assert_same_rows(
            cells_df,
            [
                (row_idx, name, value or None)
                for row_idx, row in enumerate(rows)
                for name, value in row.items()
            ],
        )
        expected.append(
            (
                kind,
                page["page_id"],
                page["fetched_at"],
                len(rows),
                len(rows[0]),
                text.removesuffix("\n"),
            )
        )
    assert_same_rows(spreadsheets_df, expected)


def test_run_summary_reports_extraction_success_per_page_kind(spark, data_dir):
    run_ids = [page["run_id"] for page in read_rows(data_dir, "quota_pages")]
    successful_runs = [
        {page["run_id"] for page, *_ in read_quota_tables(data_dir, kind)}
        for kind in ("national", "state")
    ]
    success_flags = {
        run_id: [run_id in ids for ids in successful_runs] for run_id in run_ids
    }
    expected = [
        (run_id, *flags, all(flags), any(flags), run_ids.count(run_id))
        for run_id, flags in success_flags.items()
    ]
    assert_same_rows(queries.quota_run_summary(spark, data_dir), expected)


def test_stated_totals_are_reconciled_with_allocations(spark, data_dir):
    expected = []
    for page, subclass, allocations in iter_subclass_columns(data_dir):
        stated_total = next(
            (places for name, places in allocations if name == "Total"), None
        )
        state_places = [places for name, places in allocations if name != "Total"]
        computed_total = sum(filter(None, state_places))
        outcome = (
            "unchecked"
            if stated_total is None or None in state_places
            else "agrees" if stated_total == computed_total else "differs"
        )
        expected.append(
            (
                page["page_id"],
                subclass,
                stated_total,
                computed_total,
                state_places.count(None),
                outcome,
            )
        )
    assert_same_rows(queries.allocation_totals_check(spark, data_dir), expected)


def test_allocation_history_records_only_changes(spark, data_dir):
    expected = [
        (*key, *observation, previous_places)
        for key, history in build_quota_histories(data_dir).items()
        for observation, previous_places in zip(
            history, [None] + [places for *_, places in history]
        )
        if observation[-1] != previous_places
    ]
    assert_same_rows(queries.allocation_changes(spark, data_dir), expected)


def test_demand_is_compared_with_latest_allocation(spark, data_dir):
    _, submitted_eois = run_sql(
        data_dir,
        """SELECT eoi_id, nominated_state, coalesce(visa_type, '') FROM eoi_records
           WHERE regexp_full_match(as_at_month, '(0[1-9]|1[0-2])/[0-9]{4}')
           QUALIFY rank() OVER (ORDER BY as_at_month[4:] DESC, as_at_month DESC) = 1 AND eoi_status = 'SUBMITTED'""",
    )
    expected = []
    for (state_name, subclass), history in build_quota_histories(data_dir).items():
        places = history[-1][-1]
        count = len(
            {
                eoi_id
                for eoi_id, eoi_state, visa_type in submitted_eois
                if eoi_state == state_name and subclass in visa_type
            }
        )
        expected.append(
            (state_name, subclass, places, count, count / places if places else None)
        )
    assert_same_rows(demand_vs_allocation(spark, data_dir), expected)


def test_failed_pages_and_runs_are_recorded(spark, tables, out):
    pages = [
        national("<p>"),
        national("<table>", http_status=None),
        national("x", html="<p>"),
    ]
    pages += [state(None), state("<table>")]
    queries.quota_run_summary(spark, tables.put("quota_pages", pages), out)

    def read_quarantined(name):
        return spark.read.parquet(f"{out}/{name}/verdict=quarantined").select(
            "page_id", "failure"
        )

    assert_same_rows(
        read_quarantined("national_quotas"),
        [(1, "no_table"), (2, "fetch_failed"), (3, "no_field")],
    )
    assert_same_rows(read_quarantined("state_allocations"), [(4, "no_html")])
    assert collect_tuples(spark.read.parquet(f"{out}/failed_runs")) == [
        (1, False, True, False, True, 5)
    ]


def test_national_extraction_failure_does_not_block_state_extraction(
    spark, tables, out, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(extraction, "extract_national", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        queries.quota_run_summary(
            spark, tables.put("quota_pages", [state("<table><tr><td>1")]), out
        )
    assert spark.read.parquet(f"{out}/state_allocations").count() == 1


def test_different_table_layouts_are_harmonised_into_one_series(spark, tables):
    pages = [
        national(
            "<table><tr><th>Visa Stream<th>Visa Category<th>2024&ndash;25 places<th>2025&ndash;26 places"
            "<tr><td>Kin<td>Elder<td>1,000<td>2,000<tr><td><td>Ward<td>30<td>40"
            "<tr><td colspan=2>All streams<td>1,030<td>TBC"
        ),
        national(
            "<table><tr><th colspan=4>Planned"
            "<tr><th>Places 2025/2026<th>Visa&nbsp;Category<th>Visa&nbsp;Stream<th>Notes"
            "<tr><td>2,500*<td>Elder<td>Kin<td>7<tr><td>TBC<td>Ward",
            fetched_at=timestamp_at(5),
        ),
    ]
    assert_same_rows(
        queries.harmonise_quota_series(spark, tables.put("quota_pages", pages)),
        [
            (
                "2024-25",
                "Kin",
                "Elder",
                False,
                1000,
                False,
                1,
                timestamp_at(0),
                timestamp_at(0),
                1000,
                1000,
                1,
            ),
            (
                "2024-25",
                "Kin",
                "Ward",
                False,
                30,
                False,
                1,
                timestamp_at(0),
                timestamp_at(0),
                30,
                30,
                1,
            ),
            (
                "2024-25",
                "All streams",
                "All streams",
                True,
                1030,
                False,
                1,
                timestamp_at(0),
                timestamp_at(0),
                1030,
                1030,
                1,
            ),
            (
                "2025-26",
                "Kin",
                "Elder",
                False,
                2500,
                True,
                2,
                timestamp_at(5),
                timestamp_at(0),
                2000,
                2500,
                2,
            ),
            (
                "2025-26",
                "Kin",
                "Ward",
                False,
                40,
                False,
                1,
                timestamp_at(0),
                timestamp_at(0),
                40,
                40,
                1,
            ),
        ],
    )


def test_empty_rows_do_not_affect_column_names(spark, tables):
    tables.put(
        "quota_pages", [state("<table><tr></tr><tr><th>State<tr></tr><tr><td>VIC")]
    )
    cells_df = queries.state_allocations(spark, tables.path).select(
        "row_idx", "column_name", "value"
    )
    assert_same_rows(cells_df, [(0, "State", None), (1, "State", "VIC")])


def test_oversized_entities_and_spans_do_not_abort_the_job(spark, tables, out):
    cells = [
        f"<td>&#{'7' * 5000};",
        f"<td colspan={2**31 - 1}>",
        f"<td colspan={2**31 + 1}>",
        "<td>1",
    ]
    pages = [
        make_page(f"<table><tr>{cell}", run_id=n)
        for make_page in (state, national)
        for n, cell in enumerate(cells)
    ]
    runs_df = queries.quota_run_summary(spark, tables.put("quota_pages", pages), out)
    assert_same_rows(
        runs_df.select("run_id", "all_ok"),
        [(0, True), (1, False), (2, False), (3, True)],
    )
    quarantined_df = spark.read.parquet(
        f"{out}/state_allocations/verdict=quarantined"
    ).select("run_id", "failure")
    assert_same_rows(quarantined_df, [(1, "table_too_large"), (2, "span_too_wide")])


def test_quota_series_reports_unused_pages(spark, tables, out):
    bodies = ["<tr><th>2025-26<tr><td>5", "<tr><td>5", "<tr><th>2025-26<tr><td>TBC"]
    tables.put(
        "quota_pages",
        [*(national(f"<table>{body}") for body in bodies), national("<p>")],
    )
    assert queries.harmonise_quota_series(spark, tables.path, out).count() == 1
    unused_df = spark.read.parquet(f"{out}/unused_pages").select("page_id", "reason")
    assert_same_rows(
        unused_df, [(2, "no_year_columns"), (3, "no_figures"), (4, "no_table")]
    )


def test_extracts_visible_or_hidden_tables_from_saved_pages(spark, tmp_path, out):
    visible_html = (
        "<table><tr><th>a<th rowspan=2>b<tr><tr><tr><td>1,5</table><table></table>"
    )
    combined_html = visible_html + national("<table><tr><td>x", "<td></table>")["html"]
    html_by_id = {
        1: visible_html,
        2: combined_html,
        3: f'{visible_html}<input id="{CONTENT_FIELD_ID}" value="{{">',
        4: "<p>",
        5: combined_html,
    }
    html_by_id[6] = "<table><tr><td colspan=99999999></table><table><tr><td>ok"
    (folder := tmp_path / "saved pages").mkdir()
    for page_id, text in html_by_id.items():
        (folder / f"{page_id}.html").write_text(text, encoding="utf-8")

    expected = [
        (1, "page", 0, 0, ["a", "b"]),
        (1, "page", 0, 1, [None, "b"]),
        (1, "page", 0, 3, ["1,5", None]),
    ]
    expected += [
        (2, "hidden", 0, 0, ["x", None]),
        (5, "hidden", 0, 0, ["x", None]),
        (6, "page", 1, 0, ["ok"]),
    ]
    assert_same_rows(queries.saved_quota_tables(spark, str(folder), out), expected)
    assert {
        file.name: file.read_text() for file in Path(out, "tables").rglob("*.csv")
    } == {
        "1_table_0.csv": 'a,b\n,b\n"1,5",\n',
        "1_table_1.csv": "",
        **dict.fromkeys(["2_table_0.csv", "5_table_0.csv"], "x,\n"),
        "6_table_1.csv": "ok\n",
    }
    expected_counts = [
        (1, 2, None),
        (2, 1, None),
        (3, 0, "bad_json"),
        (4, 0, "no_table"),
        (5, 1, None),
        (6, 2, None),
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/files").select("page_id", "table_count", "reason"),
        expected_counts,
    )
    assert collect_tuples(
        spark.read.parquet(f"{out}/failed_tables").select("page_id", "failure")
    ) == [(6, "table_too_large")]

    national_df = queries.national_quotas(spark, "", html_folder=str(folder))
    assert_same_rows(
        national_df.select("page_id", "value").dropna(), [(2, "x"), (5, "x")]
    )
    state_df = queries.state_allocations(spark, "", html_folder=str(folder))
    assert_same_rows(
        state_df.filter("value = '1,5'").select("page_id"), [(1,), (2,), (3,), (5,)]
    )


def test_small_page_files_are_packed_into_few_partitions(spark, tmp_path):
    for page_id in range(2000):
        (tmp_path / f"{page_id}.html").write_text(f"<p>{page_id}</p>")
    pages_df = read_page_files(spark, str(tmp_path))
    assert pages_df.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert_same_rows(
        pages_df.select("page_id", "html"), [(n, f"<p>{n}</p>") for n in range(2000)]
    )

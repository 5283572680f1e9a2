"""Tests for program page classification and status tracking."""

import csv
from bisect import bisect_right
from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from tests import by_hand
from tests.support import (
    SourceTables,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    read_rows,
    collect_tuples,
)
from visatide.plans.extracts.queries import read_extracts
from visatide.plans.programs import queries
from visatide.streaming.queries import stream_status_board

PROGRAMS = [
    {
        "state": state,
        "program": f"{state} desk",
        "link": state,
        "fallback_link": fallback_link,
        "default_status": "Check",
        "visas": "190",
    }
    for state, fallback_link in (("NSW", "spare"), ("VIC", None), ("ACT", None))
]
RULES = [
    {"state": "NSW", "priority": 2, "all_of": ["open"], "any_of": [], "status": "Open"},
    {
        "state": "NSW",
        "priority": 1,
        "all_of": ["2025-26"],
        "any_of": ["closed", "shut"],
        "status": "Closed",
    },
    {"state": "VIC", "priority": 1, "all_of": [], "any_of": [], "status": "Seen"},
    {"state": "WA", "priority": 1, "all_of": ["open"], "any_of": [], "status": "Open"},
    {"state": "NT", "priority": 1, "all_of": ["open"], "any_of": [], "status": "Open"},
]


def make_page(state, html, **overrides):
    return {"state": state, "url": state, "html": html, **overrides}


def write_program_tables(tables, pages):
    tables.put("state_programs", PROGRAMS)
    tables.put("status_rules", RULES)
    return tables.put("program_pages", pages)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    tables = SourceTables(tmp_path_factory.mktemp("programs") / "tables")
    records = [
        {
            "nominated_state": "NSW",
            "loaded_at": timestamp_at(minutes),
            "eoi_id": minutes // 2,
        }
        for minutes in range(-1, 8)
    ]
    tables.put(
        "eoi_records",
        [
            *records,
            {**records[1], "record_id": 2},
            {"nominated_state": "WA"},
            {"eoi_status": None},
        ],
    )
    pages = [
        make_page("NSW", "Re<b>OP</b>EN"),
        make_page("NSW", "open, but shut for 2025-26"),
        make_page(
            "NSW",
            "closed for 2025&ndash;26 <a title='> open'>",
            url="spare",
            fetched_at=timestamp_at(1),
        ),
        make_page("NSW", "open", http_status=500, run_id=2, fetched_at=timestamp_at(2)),
        make_page("NSW", "open", url="spare", run_id=2, fetched_at=timestamp_at(3)),
        make_page(
            "NSW", "open", url="elsewhere", run_id=3, fetched_at=timestamp_at(4.001)
        ),
        make_page("VIC", ""),
        make_page("VIC", None, run_id=2),
        make_page("WA", "open", run_id=4, fetched_at=timestamp_at(6)),
    ]
    return write_program_tables(tables, pages)


def read_programs_by_state(data_dir):
    return {
        program["state"]: program for program in read_rows(data_dir, "state_programs")
    }


def classify_pages(data_dir):
    """Return all pages in fetch order, with their matching rules and status."""
    rules = read_rows(data_dir, "status_rules")
    programs = read_programs_by_state(data_dir)
    pages = sorted(
        read_rows(data_dir, "program_pages"), key=itemgetter("fetched_at", "page_id")
    )
    for row in pages:
        row["matches"] = [
            rule["rule_id"] for rule in by_hand.find_matching_rules(row, rules)
        ]
        statuses = [
            rule["status"] for rule in rules if [rule["rule_id"]] == row["matches"][:1]
        ]
        row["status"] = (
            statuses[0]
            if statuses
            else programs.get(row["state"], {}).get("default_status")
        )
    return pages


def build_state_timelines(data_dir):
    pages = list(filter(by_hand.is_reachable, classify_pages(data_dir)))
    return {
        state: [row for row in pages if row["state"] == state]
        for state in read_programs_by_state(data_dir)
    }


def test_page_text_matches_reference_on_sample_pages(spark, sample_dir):
    pages = read_rows(sample_dir, "pages")
    expected = [
        (row["page_id"], row["html"] and by_hand.ParsedPage(row["html"]).text.lower())
        for row in pages
    ]
    assert_same_rows(queries.page_text(spark, sample_dir), expected)


def test_page_text_handles_malformed_markup(spark, tables):
    # Synthetic markup, deliberately malformed.
    cases = {
        "<!DOCTYPE html><?xml?>A<!-- <p> -- > -->B<!-->C": "abc",
        "<SCRIPT a='>'>if (a</b) '<!--'</scripted></Script >X<style>p>a{}</style>Y": "xy",
        "a<template>b<TEMPLATE>c</template><script></template></script>d</template>e</template>f": "aef",
        "1 < 2 <<i>!</i> <template></template><3": "1 < 2 <! <3",
        '<a href=it\'s title="a > b">É</a> <br/>\xa0<script-x>z': "é \xa0z",
        "&amp;lt; &Eacute;&#65;&#x1F998; &nosuch; &amp &lt;b&gt;": "&lt; éa\N{KANGAROO} &nosuch; & <b>",
        "cut <a href='off": "cut ",
        "cut <!-- off": "cut ",
        "<p " + "a='b' " * 20_000 + ">long" + "<" * 20_000: "long" + "<" * 20_000,
        "a<template><b>x</b></template>" * 20_000: "a" * 20_000,
        "<p></p>": "",
        None: None,
    }
    tables.put("pages", [{"html": markup} for markup in cases])
    assert_same_rows(
        queries.page_text(spark, tables.path), enumerate(cases.values(), 1)
    )


def test_first_matching_rule_determines_status(spark, data_dir):
    expected = [
        (
            row["page_id"],
            row["state"],
            by_hand.is_reachable(row),
            next(iter(row["matches"]), None),
            row["status"],
        )
        for row in classify_pages(data_dir)
        if row["state"] in read_programs_by_state(data_dir)
    ]
    assert_same_rows(queries.classify_status(spark, data_dir), expected)


def test_rule_coverage_counts_matches_per_rule(spark, data_dir):
    pages = list(filter(by_hand.is_reachable, classify_pages(data_dir)))
    expected = []
    for rule in read_rows(data_dir, "status_rules"):
        page_matches = [
            row["matches"] for row in pages if row["state"] == rule["state"]
        ]
        ranks = [
            matches.index(rule["rule_id"])
            for matches in page_matches
            if rule["rule_id"] in matches
        ]
        counts = (
            len(page_matches),
            len(ranks),
            ranks.count(0),
            len(ranks) - ranks.count(0),
        )
        expected.append((rule["rule_id"], rule["state"], rule["priority"], *counts))
    assert_same_rows(queries.rule_coverage(spark, data_dir), expected)


def test_every_run_reports_every_program(spark, data_dir):
    pages_by_run = defaultdict(list)
    programs = read_programs_by_state(data_dir)
    expected = []
    for row in classify_pages(data_dir):
        pages_by_run[row["run_id"]].append(row)
    for run_id, pages in pages_by_run.items():
        last_checked = f"{pages[-1]['fetched_at']:%Y-%m-%d %H:%M:%S}"
        for state, program in programs.items():
            pages_by_url = {
                row["url"]: row
                for row in pages
                if row["state"] == state and by_hand.is_reachable(row)
            }
            page = pages_by_url.get(program["link"]) or pages_by_url.get(
                program["fallback_link"]
            )
            link_and_status = (
                (page["url"], page["status"])
                if page
                else (program["link"], program["default_status"])
            )
            expected.append(
                (
                    run_id,
                    state,
                    program["program"],
                    *link_and_status,
                    program["visas"],
                    last_checked,
                )
            )
    assert_same_rows(queries.program_status_snapshot(spark, data_dir), expected)


def test_snapshot_writes_latest_run_idempotently(spark, awkward_dir, out):
    for _ in range(2):
        runs_df = queries.program_status_snapshot(spark, awkward_dir, out)
    snapshot_df = spark.read.csv(f"{out}/snapshot", header=True)
    assert snapshot_df.columns == [
        "State",
        "Program",
        "Link",
        "Status",
        "Visas",
        "Last Checked",
    ]
    assert_same_rows(snapshot_df.select("State"), [("NSW",), ("VIC",), ("ACT",)])
    assert_same_rows(
        snapshot_df, collect_tuples(runs_df.filter("run_id = 4").drop("run_id"))
    )
    assert sorted(
        collect_tuples(spark.read.parquet(f"{out}/unreachable_pages").select("page_id"))
    ) == [(4,), (8,)]


def test_csv_exports_preserve_headers_and_values(spark, tables, out):
    occupations = [' a, "b" \\ é ', "two\r\nlines", "lone\rreturn", "null", "#"]
    tables.put(
        "eoi_records",
        [
            {"occupation": occupation, "visa_type": "", "points": None}
            for occupation in occupations
        ],
    )
    write_program_tables(
        tables,
        [
            make_page("NSW", "open"),
            make_page("NSW", "", run_id=2, fetched_at=timestamp_at(-1)),
        ],
    )
    for _ in range(2):
        records_df = queries.titled_exports(spark, tables.path, out)

    statuses = {"NSW": "Open", "VIC": "Check", "ACT": "Check"}
    expected = {
        "eoi": [
            [
                "As At Month",
                "Visa Type",
                "Occupation",
                "EOI Status",
                "Points",
                "Nominated State",
                "Count EOIs",
            ],
            *(
                ["01/2026", "", occupation, "SUBMITTED", "", "VIC", "1"]
                for occupation in occupations
            ),
        ],
        "status": [
            ["State", "Program", "Link", "Status", "Visas", "Last Checked"],
            *(
                [state, f"{state} desk", state, status, "190", "2026-03-01 12:00:00"]
                for state, status in statuses.items()
            ),
        ],
    }
    assert_same_rows(
        records_df,
        [
            (name, n == 0, row)
            for name, rows in expected.items()
            for n, row in enumerate(rows)
        ],
    )
    for name, (header, *rows) in expected.items():
        (path,) = Path(out, name).rglob("part-*")
        with path.open(encoding="utf-8", newline="") as file:
            written_rows = list(csv.reader(file))
        assert written_rows[0] == header and sorted(written_rows[1:]) == sorted(rows)
    accepted_df = read_extracts(spark, "", csv_folder=f"{out}/eoi").select("occupation")
    assert_same_rows(
        accepted_df,
        [(occupation,) for occupation in occupations if "\n" not in occupation],
    )


def test_consecutive_equal_statuses_merge_into_intervals(spark, data_dir):
    expected = []
    for state, pages in build_state_timelines(data_dir).items():
        intervals = [list(group) for _, group in groupby(pages, itemgetter("status"))]
        start_times = [interval[0]["fetched_at"] for interval in intervals] + [None]
        for n, interval in enumerate(intervals):
            expected.append(
                (
                    state,
                    n + 1,
                    interval[0]["status"],
                    len(interval),
                    start_times[n],
                    start_times[n + 1],
                )
            )
    assert_same_rows(queries.status_changes(spark, data_dir), expected)


def test_records_join_program_status_as_of_load_time(spark, data_dir):
    timelines = build_state_timelines(data_dir)
    groups = defaultdict(dict)
    for record in read_rows(data_dir, "eoi_records"):
        if (pages := timelines.get(record["nominated_state"])) is not None:
            fetched_count = bisect_right(
                pages, record["loaded_at"], key=itemgetter("fetched_at")
            )
            status = pages[fetched_count - 1]["status"] if fetched_count else None
            groups[record["nominated_state"], status, record["eoi_status"]][
                record["record_id"]
            ] = record["eoi_id"]
    expected = [
        (*key, len(records), len(set(records.values())))
        for key, records in groups.items()
    ]
    assert_same_rows(queries.pool_by_program_status(spark, data_dir), expected)


def test_status_board_shows_latest_page_per_state(spark, data_dir):
    programs = read_programs_by_state(data_dir)
    expected = [
        (
            (state, *itemgetter("page_id", "fetched_at", "status")(pages[-1]))
            if pages
            else (state, None, None, programs[state]["default_status"])
        )
        for state, pages in build_state_timelines(data_dir).items()
    ]
    assert_same_rows(stream_status_board(spark, data_dir), expected)


def test_fetch_errors_are_formatted_per_console_encoding(spark, tables):
    failures = [
        {"http_status": None, "error": "h\xf4te \N{KANGAROO}"},
        {"http_status": None},
        {"http_status": 404},
        {"http_status": 503, "error": ""},
        {"error": "answered after all"},
    ]
    for name in ("release_archives", "quota_pages", "program_pages"):
        tables.put(name, failures)
    assert_matches_sql(spark, tables.path, "fetch_error_log")

"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import list_intermediate_tables, collect_tuples
from visatide.cli import build_parser, main


def test_option_types_match_job_parameters():
    parse = build_parser().parse_args
    assert parse(
        ["project_dimensions", "d", "--dimensions", "3", "Visa Type"]
    ).dimensions == [3, "Visa Type"]
    assert parse(["latest_release", "d", "--run-date", "2026-01-31"]).run_date == date(
        2026, 1, 31
    )
    assert parse(["hypercube_visible_dims", "d", "--no-show-state"]).show_state is False
    with pytest.raises(SystemExit):
        parse(["latest_release", "d", "--run-date", "soon"])


def test_defaults_to_no_filters_and_current_run_date():
    options = build_parser().parse_args(["eoi_export", "d"])
    assert (
        options.occupation,
        options.point,
        options.nominated_state,
        options.visa_type,
    ) == (None,) * 4
    assert (
        date.today() - build_parser().parse_args(["release_ingest", "d"]).run_date
    ).days in (0, -1)


def test_runs_job_from_command_line(spark, tables, out):
    tables.put("eoi_records", [{"points": "80"}, {"points": "85"}])
    options = [
        "--point",
        "80",
        "--occupation",
        "",
        "--months",
        "01/2026",
        "--run-date",
        "2026-03-15",
    ]
    main(
        [
            "eoi_export",
            tables.path,
            *options,
            "--output-dir",
            out,
            "--result",
            f"{out}/result",
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{out}/result").select("points", "eoi_count")
    ) == [("80", 1)]
    assert [folder.name for folder in Path(out).glob("selection-*/*")] == [
        "eoi_01-2026_All_20260315.csv"
    ]


def test_writes_result_and_cleans_up_intermediate_tables(spark, tables, out):
    tables_before = list_intermediate_tables(spark)
    main(
        [
            "pool_raking",
            tables.put("eoi_records", [{}]),
            "--sweeps",
            "1",
            "--result",
            out,
        ]
    )
    assert collect_tuples(spark.read.parquet(out)) == [("VIC", "9101", 1, 1.0)]
    assert list_intermediate_tables(spark) == tables_before

"""Tests for EOI counts, exports and storage using edge-case records."""

import logging
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SourceTables,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    get_pre_shuffle_plan,
    get_physical_plan,
    run_sql,
    count_shuffles,
    collect_tuples,
)
from visatide.catalog import get_jobs, get_sql_statement
from visatide.operators import sizing
from visatide.plans.eoi import batch_export, cube, queries, store
from visatide.plans.eoi.export import export_counts
from visatide.plans.eoi.records import Selection, get_monthly_snapshots
from visatide.plans.extracts.queries import read_extracts
from visatide.plans.pool.queries import queue_position, time_to_invitation
from visatide.sources.tables import read_table

# Synthetic test data with deliberately dirty values.
INVALID_MONTHS = ["13/2025", "2026-04", "04/2026\n", " 04/2026", "", None]
SAMPLE_VALUES = {
    "as_at_month": ["11/2025", "12/2025", "01/2026", "03/2026"] * 4 + INVALID_MONTHS,
    "visa_type": [
        "Subclass 190 State Backed",
        "SUBCLASS 190 ",
        "Subclass 491",
        "",
        None,
    ],
    "occupation_group": ["9101", "9102", "", None],
    "occupation": [
        '910111 "Data Analyst", a\\b\r\nc',
        "910111 Data Analyst",
        "920222 data analyst\xa0",
        "920222 Engineer 100%_É",
        "930333 engineer 100%_é",
        "940444 ",
        "",
        None,
    ],
    "eoi_status": ["SUBMITTED"] * 4
    + ["INVITED", "INVITED", "LODGED", "HOLD", "Closed", "INVITED ", "", None],
    "points": [
        "75",
        "75",
        "75",
        "075",
        "90",
        " 75",
        "75+",
        "1000",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        "",
        None,
    ],
    "nominated_state": ["VIC", "vic\t", "NSW", "", None],
    "loaded_at": [
        datetime(2025, 12, 31, 23, 59, 59, 999999),
        datetime(2026, 1, 1),
        timestamp_at(0),
    ],
}
REQUESTS = [
    {},
    {"occupation": "\xa0DATA analyst ", "point": " 75", "as_at_months": []},
    {"occupation": "100%_é"},
    {"occupation": "9?0* 100%_*", "nominated_state": "?ic*"},
    {"occupation": "*a\\b??c", "as_at_months": ["01/2026", "01/2026", None, "2026-04"]},
    {"occupation": "_"},
    {"occupation": "*", "visa_type": "491"},
    {"occupation": "Analyst*"},
    {"as_at_months": [None]},
    {"occupation": "???????", "as_at_months": ["12/2025", "13/2025"]},
    {"occupation": "*é"},
]
EMPTY_SEARCH_TERMS = dict.fromkeys(["occupation", "nominated_state", "visa_type"])
EOI_RECORD_JOBS = [
    name for name in get_jobs() if "eoi_records" in (get_sql_statement(name) or "")
]


def make_edge_case_records():
    rng = random.Random(7)
    ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1, *range(100, 220)]
    records = [
        {"record_id": n, "eoi_id": rng.choice(ids) if n % 3 else 1}
        | {name: rng.choice(values) for name, values in SAMPLE_VALUES.items()}
        for n in range(1200)
    ]
    return records + records[:100]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    tables = SourceTables(tmp_path_factory.mktemp("eoi") / "tables")
    tables.put(
        "export_requests", [EMPTY_SEARCH_TERMS | request for request in REQUESTS]
    )
    return tables.put("eoi_records", make_edge_case_records())


@pytest.mark.parametrize("name", EOI_RECORD_JOBS)
def test_job_matches_sql_on_edge_case_records(spark, awkward_dir, name):
    assert_matches_sql(spark, awkward_dir, name)


def test_export_skips_unknown_and_empty_months_and_overwrites_on_rerun(
    spark, tables, out
):
    rows = [
        {"as_at_month": "12/2025"},
        {"as_at_month": "01/2026"},
        {"as_at_month": "02/2026", "points": "60"},
    ]
    records_df = read_table(spark, tables.put("eoi_records", rows), "eoi_records")
    months = ["12/2025", "01/2026", "02/2026", "01/2099"]
    for _ in range(2):
        export = export_counts(
            records_df,
            Selection("Data Analyst", "75", " ", None),
            months,
            out,
            date(2026, 3, 15),
        )
    assert (export.unknown_months, export.empty_months) == (["01/2099"], ["02/2026"])
    assert Path(export.path).name == "eoi_All-Months_Data_Analyst_20260315.csv"
    lines = [
        line
        for file in sorted(Path(export.path).glob("part-*"))
        for line in file.read_text().splitlines()
    ]
    assert [line.split(",")[0] for line in lines] == [
        "As At Month",
        "01/2026",
        "12/2025",
    ]


@pytest.mark.parametrize(
    "occupation, start",
    [(None, "eoi_01-2026_All_2026"), ("../*{x}:", "eoi_01-2026_..-__x__-")],
)
def test_export_filename_prevents_path_traversal(spark, tables, out, occupation, start):
    records_df = read_table(
        spark, tables.put("eoi_records", [{"occupation": "../a{x}:"}]), "eoi_records"
    )
    export = export_counts(
        records_df, Selection(occupation), ["01/2026"], out, date(2026, 3, 15)
    )
    assert str(Path(export.path).parents[1]) == out and Path(
        export.path
    ).name.startswith(start)
    assert export.rows.count() == 1


def test_exports_with_same_name_and_date_overwrite_only_matching_selection(
    spark, tables, out
):
    tables.put("eoi_records", [{}, {"nominated_state": "NSW"}])
    for state in ("VIC", "NSW", " vic"):
        queries.eoi_export(spark, tables.path, out, nominated_state=state)
    assert_same_rows(
        read_extracts(spark, "", csv_folder=out).select("nominated_state"),
        [("VIC",), ("NSW",)],
    )


def test_request_counts_match_sql_without_broadcast(spark, awkward_dir):
    requests_df, records_df = (
        read_table(spark, awkward_dir, name)
        for name in ("export_requests", "eoi_records")
    )
    counts_df = batch_export.compute_request_counts(
        requests_df, records_df, most_broadcast_pairs=0
    )
    assert_same_rows(
        counts_df, run_sql(awkward_dir, get_sql_statement("eoi_batch_export"))[1]
    )


def test_export_treats_empty_strings_as_null(spark, tables):
    tables.put(
        "eoi_records",
        [{"eoi_status": ""}, {"eoi_status": None}, {"eoi_status": "", "eoi_id": 2}],
    )
    assert collect_tuples(
        queries.eoi_export(spark, tables.path).select("eoi_status", "eoi_count")
    ) == [(None, 2)]


def test_time_to_invitation_censors_eois_after_last_observation(spark, tables):
    status_histories = [
        ["INVITED"],
        ["CLOSED", "INVITED"],
        ["SUBMITTED"],
        ["HOLD", "LODGED"],
        [],
    ]
    rows = [
        {"eoi_id": eoi_id, "as_at_month": f"0{month}/2025", "eoi_status": status}
        for eoi_id, later_statuses in enumerate(status_histories)
        for month, status in enumerate(["SUBMITTED", *later_statuses], 1)
    ]
    curve_df = time_to_invitation(spark, tables.put("eoi_records", rows)).drop(
        "visa_type", "points"
    )
    assert_same_rows(
        curve_df, [(0, 5, 0, 0, 0.0), (1, 4, 1, 1, 0.25), (2, 1, 1, 0, 0.75)]
    )


def test_interrupted_batch_export_resumes_without_duplicates(
    spark, tables, out, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    tables.put("eoi_records", [{}])
    tables.put("export_requests", [EMPTY_SEARCH_TERMS])
    queries.eoi_batch_export(spark, tables.path, out)
    finished_files = set(Path(out, "exports", "request_id=1").iterdir())

    tables.put(
        "export_requests",
        [EMPTY_SEARCH_TERMS, EMPTY_SEARCH_TERMS, EMPTY_SEARCH_TERMS | {"point": "1"}],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(batch_export, "write_report", fail_write)
        queries.eoi_batch_export(spark, tables.path, out)

    assert_same_rows(
        queries.eoi_batch_export(spark, tables.path, out).select("request_id"),
        [(1,), (2,)],
    )
    assert set(Path(out, "exports", "request_id=1").iterdir()) == finished_files
    assert collect_tuples(
        spark.read.parquet(f"{out}/unmatched_requests").select("request_id")
    ) == [(3,)]


def test_resolves_dimensions_by_index_name_or_title(caplog):
    with caplog.at_level(logging.WARNING):
        dimensions = cube.resolve_dimensions(
            [12, "Visa Type", "points", 2, 13, -1, "height"]
        )
    assert dimensions == ["nominated_state", "visa_type", "points"]
    assert "[13, -1, 'height']" in caplog.text


def test_hidden_dimensions_roll_up(spark, tables):
    tables.put("eoi_records", [{"points": "70"}, {"points": "80"}])
    assert (
        queries.hypercube_visible_dims(spark, tables.path, False, True, False).count()
        == 2
    )
    assert [
        row[-1]
        for row in collect_tuples(
            queries.hypercube_visible_dims(spark, tables.path, False, False, False)
        )
    ] == [1]


def test_quarantined_records_preserve_raw_values(spark, tables, out):
    tables.put(
        "eoi_records",
        [{"as_at_month": "\t01/2026"}, {"points": " 75+"}, {"as_at_month": None}],
    )
    queries.validate_eoi_records(spark, tables.path, out)
    quarantine_df = spark.read.parquet(f"{out}/typed_records/verdict=quarantined")
    rejected_df = quarantine_df.select("record_id", "reject_reason", "raw.points")
    assert_same_rows(rejected_df, [(2, "bad_points", " 75+"), (3, "bad_month", "75")])


def test_loads_are_idempotent_and_order_independent(spark, awkward_dir, out):
    records_df = read_table(spark, awkward_dir, "eoi_records")
    for load_id in (2, 0, 2, 1):
        stored_df = store.apply_load(
            records_df.filter(f"record_id % 3 = {load_id}"), out, str(load_id)
        )
    assert_same_rows(
        stored_df, run_sql(awkward_dir, get_sql_statement("eoi_upsert"))[1]
    )
    valid_count = len(run_sql(awkward_dir, get_sql_statement("dated_records"))[1])
    assert (
        spark.read.parquet(f"{out}/invalid_month").count()
        == records_df.count() - valid_count
    )


def test_refresh_overwrites_only_affected_month_partitions(spark, tables, out):
    rows = [{"as_at_month": "12/2025"}, {}, {"eoi_id": 2}]
    records_df = read_table(spark, tables.put("eoi_records", rows), "eoi_records")
    initial_df = records_df.filter("record_id < 3")
    late_df = records_df.filter("record_id = 3")
    store.refresh_monthly_counts(initial_df, initial_df, out, "first")
    december_files = set(Path(out, "month=2025-12").iterdir())
    for _ in range(2):
        stored_df = store.refresh_monthly_counts(records_df, late_df, out, "second")
    assert set(Path(out, "month=2025-12").iterdir()) == december_files
    counts_df = stored_df.select("as_at_month", "eoi_count", "written_by")
    assert_same_rows(counts_df, [("12/2025", 1, "first"), ("01/2026", 2, "second")])


def test_incremental_run_reads_only_new_load(spark, tables, out):
    old_record = {"loaded_at": datetime(2026, 1, 5)}
    new_record = {"eoi_id": 2, "as_at_month": "02/2026"}
    for job in (queries.eoi_upsert, queries.write_periods):
        job(spark, tables.put("eoi_records", [old_record]), out)
        tables.put(
            "eoi_records", [{**old_record, "as_at_month": "12/2025"}, new_record]
        )
        result_df = job(
            spark, tables.path, out, since=date(2026, 2, 1), first_load=False
        )
        assert_same_rows(result_df.select("as_at_month"), [("01/2026",), ("02/2026",)])


def test_refresh_flags_only_updated_months(spark, tables, out):
    tables.put(
        "eoi_records", [{"loaded_at": datetime(2026, 1, 5)}, {"as_at_month": "02/2026"}]
    )
    queries.write_periods(spark, tables.path, out)
    result_df = queries.write_periods(
        spark, tables.path, out, since=date(2026, 2, 1), first_load=False
    )
    assert_same_rows(
        result_df.select("as_at_month", "refreshed"),
        [("01/2026", False), ("02/2026", True)],
    )


def test_prefilter_keeps_all_matches_for_selective_requests(spark, tables):
    tables.put("eoi_records", make_edge_case_records())
    tables.put(
        "export_requests",
        [
            EMPTY_SEARCH_TERMS | {"occupation": "é"},
            EMPTY_SEARCH_TERMS | {"as_at_months": ["12/2025"]},
        ],
    )
    assert_matches_sql(spark, tables.path, "eoi_batch_export")


@pytest.fixture
def many_records(tables, monkeypatch) -> str:
    """Write enough records for 20 tasks, skewed towards one group and including duplicates and corrections."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    rows = [
        {"eoi_id": n % 900, "nominated_state": "VIC" if n % 7 else None}
        for n in range(2000)
    ]
    return tables.put("eoi_records", rows)


def test_large_input_is_repartitioned_before_aggregation(spark, many_records):
    pre_shuffle_plan = get_pre_shuffle_plan(
        queries.hypercube_visible_dims(spark, many_records)
    )
    assert "Aggregate" not in pre_shuffle_plan and ", 20)" in pre_shuffle_plan
    assert_matches_sql(spark, many_records, "hypercube_visible_dims")
    assert_matches_sql(spark, many_records, "eoi_hypercube")


def test_refresh_does_not_aggregate_before_shuffle(spark, many_records, monkeypatch):
    def spy_write_table(df, *args, **kwargs):
        pre_shuffle_plans.append(get_pre_shuffle_plan(df))
        return original_write_table(df, *args, **kwargs)

    pre_shuffle_plans = []
    original_write_table = store.write_table
    monkeypatch.setattr(store, "write_table", spy_write_table)
    assert_matches_sql(spark, many_records, "write_periods")
    assert "Aggregate" not in pre_shuffle_plans[-1] and ", 20)" in pre_shuffle_plans[-1]


@pytest.fixture
def many_cells(tables, monkeypatch) -> str:
    """Write records for 1,000 small cube cells and a skewed one, with duplicates, null IDs and null or empty values."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    small_cell_rows = [
        {"eoi_id": n % 3 or None, "points": str(n % 1000)} for n in range(1500)
    ]
    skewed_rows = [
        {"eoi_id": n % 400 or None, "eoi_status": "HOLD"} for n in range(600)
    ]
    blank_rows = [
        {"points": points, "nominated_state": state}
        for points in (None, "")
        for state in (None, "")
    ]
    return tables.put(
        "eoi_records",
        small_cell_rows + small_cell_rows[:100] + skewed_rows + blank_rows,
    )


def test_refresh_limits_aggregated_cells_per_task(spark, many_cells, monkeypatch):
    def spy_gathered(cells_df, *args):
        cells_per_task.extend(
            row["count"]
            for row in cells_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_gathered(cells_df, *args)

    cells_per_task = []
    original_gathered = store.gathered
    monkeypatch.setattr(store, "gathered", spy_gathered)
    assert_matches_sql(spark, many_cells, "write_periods")
    assert sum(cells_per_task) == 1005 and max(cells_per_task) <= 100


@pytest.mark.parametrize(
    "name", ["eoi_hypercube", "latest_period", "project_dimensions", "top_occupations"]
)
def test_counts_are_exact_for_small_and_skewed_groups(spark, many_cells, name):
    assert_matches_sql(spark, many_cells, name)


@pytest.mark.parametrize("dimensions", [[], ["points"], ["record_id"]])
def test_count_eois_supports_custom_aggregates_on_large_input(
    spark, many_cells, dimensions
):
    records_df = read_table(spark, many_cells, "eoi_records")
    measure = F.max("record_id") - F.count_distinct("eoi_status")
    expected_df = records_df.groupBy(*dimensions).agg(
        measure, F.count_distinct("eoi_id")
    )
    assert_same_rows(
        cube.count_eois(records_df, dimensions, measure=measure),
        collect_tuples(expected_df),
    )


def test_deduplication_parallelism_scales_with_input_size(spark, many_records, out):
    stored_df = queries.eoi_upsert(spark, many_records, out)
    assert len(stored_df.inputFiles()) == 20
    assert_same_rows(
        stored_df, run_sql(many_records, get_sql_statement("eoi_upsert"))[1]
    )

    snapshots_df = get_monthly_snapshots(
        read_table(spark, many_records, "eoi_records"), "nominated_state"
    )
    assert "Aggregate" not in get_pre_shuffle_plan(snapshots_df)
    assert_same_rows(
        snapshots_df.drop("month"),
        collect_tuples(stored_df.select("eoi_id", "nominated_state")),
    )


def test_subtotals_shuffle_records_once_and_counts_once(spark, awkward_dir):
    assert count_shuffles(queries.eoi_subtotals(spark, awkward_dir)) == 2


def test_subtotals_are_exact_with_split_months_and_skewed_eoi(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    pre_window_plan = get_physical_plan(
        queries.eoi_subtotals(spark, awkward_dir)
    ).rpartition("Window")[2]
    assert "Aggregate" in pre_window_plan
    assert_matches_sql(spark, awkward_dir, "eoi_subtotals")


@pytest.mark.parametrize("repeats", [1, 2, 50])
def test_subtotals_count_null_ids_once_per_cell(spark, tables, monkeypatch, repeats):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    rows = [
        {"eoi_id": None, "points": points} for points in ("75", "", None)
    ] * repeats + [{}]
    counts_df = queries.eoi_subtotals(spark, tables.put("eoi_records", rows)).filter(
        "shown IN ('NYN', 'NNN')"
    )
    expected = [("NYN", "75", 2), ("NYN", "", 1), ("NYN", None, 1), ("NNN", None, 4)]
    assert_same_rows(counts_df.select("shown", "points", "eoi_count"), expected)


def test_unskewed_queue_ranking_adds_one_shuffle_after_snapshots(spark, awkward_dir):
    assert count_shuffles(queue_position(spark, awkward_dir)) == 2


@pytest.mark.parametrize("rows_per_task, is_crowded", [(1000, True), (100_000, False)])
def test_queue_positions_match_with_and_without_skew_handling(
    spark, tables, monkeypatch, rows_per_task, is_crowded
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    skewed_rows = [
        {"eoi_id": n * 500 or None, "occupation": None, "points": str(60 + n % 7)}
        for n in range(300)
    ]
    queue_exit_rows = [
        {"eoi_id": 500},
        {"eoi_id": 1000, "eoi_status": "CLOSED"},
        {"eoi_id": 1500, "points": None},
    ]
    rows_with_ids = [
        row | {"record_id": n}
        for n, row in enumerate(skewed_rows + queue_exit_rows, 5000)
    ]
    tables.put(
        "eoi_records", make_edge_case_records() + rows_with_ids + rows_with_ids[:20]
    )
    assert (
        "SortMergeJoin" in get_physical_plan(queue_position(spark, tables.path))
    ) == is_crowded
    assert_matches_sql(spark, tables.path, "queue_position")


def test_load_is_scanned_once_each_for_count_merge_and_quarantine(spark, tables, out):
    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    rows = [{}, {"as_at_month": "12/2025"}, {"as_at_month": None}]
    records_df = read_table(spark, tables.put("eoi_records", rows), "eoi_records")
    for load_count in (1, 2):
        store.apply_load(
            records_df.mapInArrow(track_rows_read, records_df.schema),
            out,
            str(load_count),
        )
        assert rows_read.value == load_count * 3 * len(rows)


def test_merge_pushes_down_month_filter(spark, tables, out, monkeypatch):
    table = store.open_snapshot_table(spark, out)
    monkeypatch.setattr(table, "replace", lambda df: df)
    updates_df = store.to_snapshot_rows(
        read_table(spark, tables.put("eoi_records", [{}]), "eoi_records")
    )
    assert "EqualTo(as_at_month,01/2026)" in get_physical_plan(
        store.merge_snapshots(table, updates_df)
    )


@pytest.mark.parametrize(
    "first_months, second_months",
    [(INVALID_MONTHS, ["01/0000"]), (["12/9999"], INVALID_MONTHS)],
)
def test_upsert_handles_null_ids_and_loads_without_valid_months(
    spark, tables, first_months, second_months
):
    first_load = [
        {"as_at_month": month, "loaded_at": datetime(2025, 6, 1)}
        for month in first_months
    ]
    second_load = [{"as_at_month": month} for month in second_months]
    versions = [
        {"eoi_id": eoi_id, "points": points}
        for eoi_id in (None, 1)
        for points in ("75", "", None)
    ]
    rows = [row | version for row in first_load + second_load for version in versions]
    rows_with_ids = [row | {"record_id": n} for n, row in enumerate(rows)]
    assert_matches_sql(
        spark, tables.put("eoi_records", rows_with_ids * 2), "eoi_upsert"
    )

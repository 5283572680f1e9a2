"""Tests for employment figures and their partitioning by state."""

import logging
import random
from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SourceTables,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_tuples,
)
from visatide.catalog import get_jobs, get_sql_statement
from visatide.plans.employment import figures, queries
from visatide.sources.tables import read_table

RELEASES = [date(2025, 11, 1), date(2026, 1, 1), date(2026, 2, 1)]

# Synthetic values chosen to exercise edge cases.
EDGE_CASE_STATES = [
    "nsw",
    "NSW ",
    "007",
    "a/b=c%20",
    "\xcele" * 99,
    "__HIVE_DEFAULT_PARTITION__",
    "",
    None,
]
SAMPLE_VALUES = {
    "release_month": RELEASES,
    "state_name": ["NSW"] * 9 + EDGE_CASE_STATES,
    "region_id": [*range(40), None],
    "occupation_group": ["9101", "", None],
    "obs_month": [
        date(2024, 2, 1),
        date(2025, 1, 1),
        date(2025, 2, 1),
        date(2026, 2, 1),
        None,
    ],
    "employed": [0, 0, 5, 7, 1000, None],
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = random.Random(3)
    rows = [
        {
            "row_id": n**2,
            **{column: rng.choice(values) for column, values in SAMPLE_VALUES.items()},
        }
        for n in range(1500)
    ]
    small_release = [
        {"row_id": -n, "release_month": date(2025, 10, 1)} for n in range(1, 101)
    ]
    tables = SourceTables(tmp_path_factory.mktemp("employment") / "tables")
    tables.put("eoi_records", [{"nominated_state": "NSW"}, {"nominated_state": "NT"}])
    return tables.put("employment_rows", rows + small_release)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in get_jobs()
        if "employment_rows" in (get_sql_statement(name) or "")
    ],
)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert_matches_sql(spark, awkward_dir, name)


def test_state_is_split_into_numbered_parts_only_above_row_limit(spark, tables):
    tables.put(
        "employment_rows",
        [{"state_name": state} for state in ["NT", "WA", "NT", None, "WA", "WA"]],
    )
    assert_same_rows(
        queries.export_parts(spark, tables.path, row_limit=2).select(
            "part_name", "first_row_id", "last_row_id"
        ),
        [
            ("2026-02_nero_NT", 1, 3),
            ("2026-02_nero_WA_part1", 2, 5),
            ("2026-02_nero_WA_part2", 6, 6),
        ],
    )


def test_state_partitions_round_trip_within_file_row_limit(
    spark, data_dir, out, caplog
):
    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            summary_df = queries.write_state_parts(spark, data_dir, out, row_limit=1000)
    _, expected = run_sql(
        data_dir,
        """SELECT release_month, state_name, count(*), count(DISTINCT region_id), sum(employed)
           FROM employment_rows WHERE state_name <> '' GROUP BY ALL""",
    )
    assert_same_rows(summary_df.drop("file_count"), expected)
    row_counts = [
        pq.ParquetFile(file).metadata.num_rows for file in Path(out).rglob("*.parquet")
    ]
    assert max(row_counts) <= 1000 and len(row_counts) == sum(
        row[-1] for row in collect_tuples(summary_df)
    )
    dropped_count = read_table(spark, data_dir, "employment_rows").count() - sum(
        row_counts
    )
    assert f"Dropped {dropped_count} rows" in caplog.text


def test_state_partitions_round_trip_as_csv(spark, awkward_dir, out):
    csv_summary_df = queries.write_state_parts(
        spark, awkward_dir, out, row_limit=50, as_csv=True
    )
    assert_same_rows(
        csv_summary_df,
        collect_tuples(queries.write_state_parts(spark, awkward_dir, row_limit=50)),
    )
    assert (
        max(len(file.read_bytes().splitlines()) for file in Path(out).rglob("*.csv"))
        == 1 + 50
    )


def test_release_upsert_is_idempotent_and_order_independent(spark, awkward_dir, out):
    employment_df = read_table(spark, awkward_dir, "employment_rows")
    for month in [*RELEASES[::-1], RELEASES[1]]:
        upserted_df = figures.apply_release(
            employment_df.filter(F.col("release_month") == month), out, str(month)
        )
    assert_same_rows(
        upserted_df, run_sql(awkward_dir, get_sql_statement("nowcast_upsert"))[1]
    )
    applied_df = employment_df.filter(F.col("release_month").isin(RELEASES))
    non_null_key_df = applied_df.dropna(subset=list(figures.OBSERVATION_KEYS))
    assert (
        spark.read.parquet(f"{out}/null_key").count()
        == applied_df.count() - non_null_key_df.count()
    )


def test_incremental_run_applies_only_new_releases(spark, tables, out):
    rows = [
        {"release_month": month, "region_id": n, "obs_month": RELEASES[0]}
        for n, month in enumerate(RELEASES)
    ]
    queries.nowcast_upsert(spark, tables.put("employment_rows", rows[:1]), out)
    upserted_df = queries.nowcast_upsert(
        spark, tables.put("employment_rows", rows), out, since=RELEASES[2]
    )
    assert_same_rows(upserted_df.select("region_id"), [(0,), (2,)])


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT release_month, state_name, list_sort(list(employed))
           FROM employment_rows WHERE employed NOT NULL GROUP BY ALL""",
    )
    values_by_group = {(release, state): values for release, state, values in groups}
    estimates = collect_tuples(queries.approx_employment_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(groups)
    for release, state, percentile, count, employed in estimates:
        values = values_by_group[release, state]
        assert count == len(values) and employed in values
        assert bisect_right(values, employed) + 1 >= (percentile - 1) / 100 * count
        assert bisect_left(values, employed) - 1 <= (percentile + 1) / 100 * count

"""Tests that compare generic operators with window-based and pure Python references on skewed data."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, setting, collect_tuples
from visatide.operators import ordered, sizing
from visatide.operators.components import connected_components
from visatide.operators.joins import lookup_join, salt_by_hash, with_group_totals
from visatide.operators.latest import get_latest_per_key
from visatide.operators.ordered import OrderedGroups, as_of_join
from visatide.operators.raking import rake

PARTITION_STRATEGIES = {
    "by_sorting": lambda df: OrderedGroups.by_sorting(df, ["key"], ["id"], width=31),
    "by_sorting_into_wide_blocks": lambda df: OrderedGroups.by_sorting(
        df, ["key"], ["id"]
    ),
    "by_position": lambda df: OrderedGroups.by_position(df, ["key"], "id", width=7),
}


@pytest.fixture(scope="module")
def rows(spark):
    rng, values = random.Random(5), []
    while len(values) < 2000:
        values += [rng.choice([None, None, 1, 2])] * rng.choice([1, 1, 2, 90])
    keys = ["hot"] * 6 + ["a", "b", None]
    records = [(rng.choice(keys), n - 50, value) for n, value in enumerate(values)]
    return spark.createDataFrame(records, "key string, id long, value long")


@pytest.mark.parametrize("cut", PARTITION_STRATEGIES.values(), ids=PARTITION_STRATEGIES)
def test_prefix_aggregates_match_window_functions(rows, cut):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = F.col("value")
    assert_same_rows(
        cut(rows).with_sum_before("x", value),
        collect_tuples(rows.withColumn("x", F.sum(value).over(window))),
    )
    previous_non_null = F.last(value, ignorenulls=True).over(window)
    assert_same_rows(
        cut(rows).with_last_before("x", value),
        collect_tuples(rows.withColumn("x", previous_non_null)),
    )


@pytest.mark.parametrize("cut", PARTITION_STRATEGIES.values(), ids=PARTITION_STRATEGIES)
def test_runs_are_merged_across_block_boundaries(rows, cut):
    expected = []
    for key in ("hot", "a", "b", None):
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in collect_tuples(rows) if row[0] == key),
                lambda row: row[2],
            )
        ]
        starts = [{"id": run[0][1]} for run in runs] + [None]
        for n, run in enumerate(runs):
            expected.append(
                (
                    key,
                    run[0][2],
                    n + 1,
                    len(run),
                    starts[n],
                    {"id": run[-1][1]},
                    starts[n + 1],
                )
            )
    assert_same_rows(cut(rows).runs("value"), expected)


def test_sorted_blocks_split_group_with_identical_timestamps(spark):
    df = spark.range(50_000).withColumns({"key": F.lit("hot"), "time": F.lit(0)})
    block_sizes_df = (
        OrderedGroups.by_sorting(df, ["key"], ["time", "id"], width=1000)
        .rows.groupBy("_block")
        .count()
    )
    assert block_sizes_df.select(F.max("count")).first()[0] == 1000


@pytest.mark.parametrize("most_broadcast_moments", [0, 1000])
def test_as_of_join_matches_latest_change_at_or_before_event(
    spark, monkeypatch, most_broadcast_moments
):
    monkeypatch.setattr(ordered, "MOST_BROADCAST_MOMENTS", most_broadcast_moments)
    rng = random.Random(2)
    changes = [
        (rng.choice("aab"), rng.randrange(5, 40), n, rng.choice(["x", "y", None]))
        for n in range(60)
    ]
    events = [(rng.choice("aaabc"), rng.randrange(45), n) for n in range(900)]
    expected = [
        (
            key,
            time,
            n,
            max((c for c in changes if c[0] == key and c[1] <= time), default=[None])[
                -1
            ],
        )
        for key, time, n in events
    ]
    schema = "key string, time int, id int"
    changes_df = spark.createDataFrame(changes, f"{schema}, state string")
    joined_df = as_of_join(
        spark.createDataFrame(events, schema),
        changes_df,
        ["key"],
        "time",
        "id",
        salt_by_hash("id"),
    )
    assert_same_rows(joined_df, expected)


def test_latest_per_key_preserves_null_keys_and_values(spark):
    versions = [(None, 1, "old"), (None, 2, None), ("k", 1, "only")]
    df = spark.createDataFrame(versions, "key string, time int, value string")
    latest_df = get_latest_per_key(df, ["key"], ["time"], seen=F.count("*"))
    assert_same_rows(latest_df, [(None, 2, None, 2), ("k", 1, "only", 1)])


def test_group_totals_match_window_sum(rows):
    expected_df = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_group_totals(rows, ["key"], salt_by_hash("id"), total=F.sum("value")),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("most_broadcast_rows", [1, 100])
def test_lookup_join_matches_standard_join_with_and_without_broadcast(
    spark, rows, how, most_broadcast_rows
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", None), ("unused", 3)], "key string, extra int"
    )
    joined_df = lookup_join(
        rows, lookup_df, ["key"], salt_by_hash("id"), how, most_broadcast_rows
    )
    assert_same_rows(joined_df, collect_tuples(rows.join(lookup_df, "key", how)))


@pytest.mark.parametrize("edges_per_batch", [1, 40, 10_000])
def test_connected_components_on_chain_star_and_pair_graphs(spark, edges_per_batch):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch
    ):
        labels_df = connected_components(
            spark.createDataFrame(edges, "src long, dst long")
        )
    components_df = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select("nodes")
    )
    assert_same_rows(
        components_df,
        [(list(range(200)),), (list(range(1000, 1100)),), ([2000, 2001],)],
    )


def test_raking_matches_reference_implementation(spark):
    rng = random.Random(4)
    pairs = [(a, b) for a in range(4) for b in range(9) if a != b]
    rows = [
        (a, b, 0 if a == 0 else rng.randrange(9), rng.randrange(1, 9)) for a, b in pairs
    ]
    cells_df = spark.createDataFrame(rows, "a int, b int, target long, fitted long")
    expected = [[*row[:3], float(row[3])] for row in rows]
    for margin in (0, 1) * 4:
        for value in {row[margin] for row in expected}:
            margin_rows = [row for row in expected if row[margin] == value]
            target_total, fitted_total = (
                sum(row[column] for row in margin_rows) for column in (2, 3)
            )
            for row in margin_rows:
                row[3] *= target_total / fitted_total if fitted_total else 0
    assert_same_rows(rake(cells_df, ("a", "b"), "target", "fitted", 4), expected)


def test_range_partitions_are_balanced_with_few_keys_given_accurate_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    sizes = {"a": 100, "b": 1800, "c": 100}
    df = spark.createDataFrame(
        [(key, n // 2) for key in sizes for n in range(sizes[key])],
        "key string, id int",
    )
    partitioned_df = sizing.repartition_by_key_range(df, "key", "id", sizes=sizes)
    assignments = collect_tuples(
        partitioned_df.select(F.spark_partition_id(), "key", "id")
    )
    keys_by_partition = [
        [key for _, key, _ in group]
        for _, group in groupby(sorted(assignments), lambda row: row[0])
    ]
    assert len(assignments) == 2000 and len(set(assignments)) == 1000
    assert len(keys_by_partition) == 10 and all(
        len(keys) < 300 and len(set(keys)) <= 2 for keys in keys_by_partition
    )


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 7, "b": 0, None: 1}])
def test_range_partitioning_preserves_rows_given_inaccurate_sizes(spark, sizes):
    rows = [("a", 1), ("a", 1), ("a", None), ("b", 2), ("", 3), (None, 4)]
    partitioned_df = sizing.repartition_by_key_range(
        spark.createDataFrame(rows, "key string, id int"), "key", "id", sizes=sizes
    )
    assert_same_rows(partitioned_df.drop(sizing.RANGE_COLUMN), rows)

"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import setting
from visatide.catalog import get_jobs
from visatide.operators.joins import (
    salt_by_hash,
    salt_by_id,
    salted_join,
    with_group_totals,
)
from visatide.operators.ordered import OrderedGroups
from visatide.plans.eoi.batch_export import compute_request_counts
from visatide.plans.pool.standing import compute_queue_positions
from visatide.plans.quotas.tables import national_tables
from visatide.plans.scrape import pages, ragged
from visatide.sources.tables import read_table

HOT_KEY_ROWS = 400_000

# Each operation receives a fully skewed DataFrame: all rows share one key.
HOT_KEY_OPERATIONS = {
    "group totals": lambda df: with_group_totals(
        df, ["key"], salt_by_id("id"), size=F.count("*")
    ),
    "salted join": lambda df: salted_join(
        df, df.select("key").distinct(), ["key"], salt_by_hash("id"), "inner"
    ),
    "running total": lambda df: OrderedGroups.by_sorting(
        df, ["key"], ["id"]
    ).with_sum_before("sum", F.col("id")),
    "aligned rows": lambda df: ragged.align_to_table_width(
        df.selectExpr(
            "key AS table_id",
            "int(id) AS row_idx",
            "id = 0 AS is_header",
            "array('a') AS cells",
        )
    ),
    "requests": lambda df: compute_request_counts(
        df.sparkSession.sql(
            """SELECT 1L AS request_id, 'cook' AS occupation, '' AS point, '' AS nominated_state, '' AS visa_type,
                      array('01/2026') AS as_at_months"""
        ),
        df.selectExpr(
            "id AS eoi_id",
            "'01/2026' AS as_at_month",
            "concat('Cook ', key) AS occupation",
            *(
                f"string(id) AS {name}"
                for name in ("points", "visa_type", "eoi_status", "nominated_state")
            ),
        ),
        most_broadcast_pairs=0,
    ),
    "queue": lambda df: compute_queue_positions(
        df.selectExpr(
            "id AS record_id",
            "id AS eoi_id",
            "key AS loaded_at",
            "'01/2026' AS as_at_month",
            "'SUBMITTED' AS eoi_status",
            *(
                f"string(key) AS {name}"
                for name in ("points", "visa_type", "occupation")
            ),
        )
    ),
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "operator", HOT_KEY_OPERATIONS.values(), ids=HOT_KEY_OPERATIONS
)
def test_hot_key_is_distributed_across_partitions(spark, operator):
    skewed_df = spark.range(HOT_KEY_ROWS).withColumn(
        "key", F.floor(F.col("id") / HOT_KEY_ROWS)
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", 32),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        partition_counts = (
            operator(skewed_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .value_counts()
        )
    assert (
        max(partition["counts"] for partition in partition_counts.to_pylist())
        < HOT_KEY_ROWS / 3
    )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("available_periods", "eoi_id"),
        ("eoi_hypercube", "english_score"),
        ("export_file_names", "payload"),
        ("fetch_error_log", "html"),
        ("release_calendar", "body"),
    ],
)
def test_unused_columns_are_pruned(spark, tables, plan_of, name, unread):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(get_jobs()[name](spark, tables.path))
    )
    assert read_schemas and not any(f"{unread}:" in schema for schema in read_schemas)


def test_response_kind_filter_is_pushed_down(spark, tables, plan_of):
    assert "EqualTo(kind,cube_def)" in plan_of(
        get_jobs()["cube_definition"](spark, tables.path)
    )


@pytest.mark.parametrize(
    "table, parse",
    [
        ("quota_pages", national_tables),
        ("result_pages", lambda df: pages.explode_grid_positions(pages.grids(df))),
        ("result_pages", pages.table_rows),
    ],
)
def test_pages_are_parsed_once_without_shuffle(spark, tables, plan_of, table, parse):
    plan = plan_of(parse(read_table(spark, tables.path, table)))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("read_tables(") == 1

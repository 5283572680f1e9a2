"""Tests for writers, versioned tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, setting, list_intermediate_tables
from visatide.sources.files import Folder
from visatide.sources.sinks import write_csv
from visatide.sources.versioned import VersionedTable
from visatide.workspace import (
    SHARED_FOLDER_SETTING,
    clearing_steps,
    materialize_and_clean_up,
    output_folder,
    run_concurrently,
    settle,
    shared_folder,
)


def make_monthly_df(spark, *rows):
    return spark.createDataFrame(rows, "month string, n int")


def test_edge_case_strings_round_trip_through_csv(spark, out):
    texts = [
        "",
        None,
        " padded ",
        "a,b",
        '"',
        "back\\",
        'x\\"y',
        "\n",
        "a\r\nb\r",
        "#comment",
        "null",
        "\ufeff",
        "\t",
    ]
    rows = [(text, n) for n, text in enumerate(texts)]
    assert_same_rows(
        write_csv(spark.createDataFrame(rows, "text string, n int"), f"{out}/[a]*"),
        rows,
    )


def test_merge_rewrites_only_affected_partitions(spark, out):
    table = VersionedTable(spark, out, partition="month")
    assert table.read() is None
    table.merge(make_monthly_df(spark, ("jan", 1), ("feb", 2)), DataFrame.distinct)
    merged_df = table.merge(
        make_monthly_df(spark, ("feb", 2), ("feb", 3), ("mar", 4)), DataFrame.distinct
    )
    assert_same_rows(merged_df, [("jan", 1), ("feb", 2), ("feb", 3), ("mar", 4)])
    assert table.superseded_folders() == [f"{out}/v1/part=feb"]
    assert not Path(out, "v2", "part=jan").exists()


def test_replace_with_no_rows_truncates_partition(spark, out):
    table = VersionedTable(spark, out, partition="month")
    table.replace(make_monthly_df(spark, ("jan", 1), ("feb", 2)))
    assert_same_rows(table.replace(make_monthly_df(spark), ["jan"]), [("feb", 2)])


def test_merge_failure_before_manifest_commit_leaves_table_unchanged(
    spark, out, monkeypatch
):
    def failing_move(*_):
        raise OSError("stopped")

    table = VersionedTable(spark, out, partition="month")
    table.replace(make_monthly_df(spark, ("jan", 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", failing_move)
        table.merge(make_monthly_df(spark, ("jan", 2), ("feb", 9)), DataFrame.distinct)
    assert_same_rows(table.read(), [("jan", 1)])
    assert_same_rows(
        table.merge(make_monthly_df(spark, ("jan", 3)), DataFrame.distinct),
        [("jan", 1), ("jan", 3)],
    )


def make_fake_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_output_folder_defaults_to_shared_folder():
    spark = make_fake_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert output_folder(spark, None, "job").startswith("hdfs:///shared/job-")
    assert output_folder(spark, "hdfs:///chosen", "job") == "hdfs:///chosen"


def test_cluster_requires_shared_folder_config():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_fake_session({}))


@pytest.mark.parametrize("coalescing", [True, False])
def test_materialize_and_clean_up_keeps_only_compacted_result_and_existing_tables(
    spark, coalescing
):
    def count_self_union(df):
        return (
            materialize_and_clean_up(lambda: settle(df).union(df)).groupBy("id").count()
        )

    existing_df = settle(spark.range(50))
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", coalescing):
        counts_df = materialize_and_clean_up(count_self_union, existing_df)
    assert_same_rows(counts_df, [(n, 2) for n in range(50)])
    assert (
        len(set(shared_dir.iterdir()) ^ paths_before)
        == len(counts_df.inputFiles())
        == 1
        and existing_df.count() == 50
    )


def test_failed_scope_cleans_up_only_its_intermediate_tables_across_threads(spark):
    existing_df = settle(spark.range(5))
    tables_before = list_intermediate_tables(spark)
    with pytest.raises(OSError, match="stopped"), clearing_steps():
        run_concurrently(
            spark,
            lambda: settle(existing_df),
            lambda: materialize_and_clean_up(settle, existing_df),
        )
        assert len(list_intermediate_tables(spark) - tables_before) == 2
        raise OSError("stopped")
    assert list_intermediate_tables(spark) == tables_before and existing_df.count() == 5

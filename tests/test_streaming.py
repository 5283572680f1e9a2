"""Tests for how streaming jobs handle late data, duplicates and failure recovery."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    timestamp_at,
    write_landing_file,
    run_sql,
    list_intermediate_tables,
    make_zip,
)
from tests.test_extracts import make_csv_line, make_payload
from tests.test_programs import make_page, write_program_tables
from tests.test_releases import FEBRUARY_URL, JANUARY_URL
from visatide.catalog import get_sql_statement
from visatide.operators import sizing
from visatide.sources.tables import read_table
from visatide.streaming import (
    eoi_counts,
    extracts,
    fetch_health,
    outages,
    queries,
    releases,
    runner,
    status_board,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@contextmanager
def stopping(module):
    """Inject a failure after a micro-batch is written but before it is committed to the checkpoint."""

    def process_with_failure(stream, store_dir, apply, **options):
        def apply_and_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            raise OSError("stopped")

        runner.drain(stream, store_dir, apply_and_fail, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(module, "drain", process_with_failure)
        yield


def test_extracts_are_ingested_exactly_once(spark, landing, out):
    def run():
        return extracts.ingest_extracts(spark, str(landing), out).select(
            "extract_id", "eoi_count", "verdict", "month"
        )

    first_extract = {"extract_id": 1, "payload": make_payload(make_csv_line(21), "cut")}
    write_landing_file(landing, "eoi_extracts", [first_extract])
    run()
    write_landing_file(
        landing,
        "eoi_extracts",
        [first_extract, {"extract_id": 2, "payload": make_payload(make_csv_line(22))}],
    )
    with stopping(extracts):
        run()
    expected = [
        (1, 21, "accepted", "2026-01"),
        (1, None, "quarantined", "none"),
        (2, 22, "accepted", "2026-01"),
    ]
    assert_same_rows(run(), expected)

    files_before = set(Path(out, "lines").rglob("*"))
    run()
    assert set(Path(out, "lines").rglob("*")) == files_before


def test_micro_batch_cleans_up_intermediate_tables(spark, landing, out):
    tables_before = list_intermediate_tables(spark)
    write_landing_file(
        landing, "eoi_extracts", [{"payload": make_payload(make_csv_line(21))}]
    )
    assert_same_rows(
        extracts.ingest_extracts(spark, str(landing), out).select("eoi_count"), [(21,)]
    )
    assert list_intermediate_tables(spark) == tables_before


def test_corrected_record_is_removed_from_previous_group(spark, landing, out):
    def run():
        return eoi_counts.update_counts(spark, str(landing), out).drop("visa_type")

    write_landing_file(
        landing,
        "eoi_records",
        [{"record_id": 1}, {"record_id": 2, "as_at_month": "12/2025"}],
    )
    assert_same_rows(run(), [("01/2026", "SUBMITTED", 1), ("12/2025", "SUBMITTED", 1)])
    write_landing_file(
        landing,
        "eoi_records",
        [{"record_id": 3, "eoi_status": "INVITED"}, {"record_id": 1}],
    )
    with stopping(eoi_counts):
        run()
    write_landing_file(
        landing,
        "eoi_records",
        [{"record_id": 4, "eoi_status": "HOLD", "loaded_at": timestamp_at(-1)}],
    )
    run()
    write_landing_file(
        landing, "eoi_records", [{"record_id": 5, "as_at_month": "13/2025"}]
    )
    assert_same_rows(run(), [("01/2026", "INVITED", 1), ("12/2025", "SUBMITTED", 1)])


def test_status_board_ignores_failed_fetches_and_stale_pages(
    spark, tables, landing, out
):
    def run():
        programs_df, rules_df = (
            read_table(spark, tables.path, name)
            for name in ("state_programs", "status_rules")
        )
        return status_board.update_board(programs_df, rules_df, str(landing), out).drop(
            "fetched_at"
        )

    write_program_tables(tables, [])
    write_landing_file(landing, "program_pages", [make_page("NSW", "open")])
    with stopping(status_board):
        run()
    late_page = make_page("NSW", "", page_id=2, fetched_at=timestamp_at(-1))
    failed_page = make_page("NSW", "", page_id=3, http_status=503)
    write_landing_file(landing, "program_pages", [late_page, failed_page])
    assert_same_rows(
        run(), [("NSW", 1, "Open"), ("VIC", None, "Check"), ("ACT", None, "Check")]
    )


def test_only_newer_valid_download_replaces_records(spark, landing, out):
    def run():
        catalog_df = releases.ingest_releases(spark, str(landing), out).select(
            "archive_id", "record_count"
        )
        return catalog_df, releases.open_record_table(spark, out).read().select(
            "archive_id", "employed"
        )

    def make_download(archive_id, url, minutes, text):
        body = make_zip({"a.csv": f"employed\n{text}"})
        return {
            "archive_id": archive_id,
            "url": url,
            "fetched_at": timestamp_at(minutes),
            "body": body,
        }

    write_landing_file(
        landing,
        "release_archives",
        [
            make_download(1, JANUARY_URL, 0, "10\n11"),
            make_download(2, FEBRUARY_URL, 0, "20"),
        ],
    )
    run()
    write_landing_file(
        landing,
        "release_archives",
        [make_download(3, JANUARY_URL, 1, "30"), make_download(4, FEBRUARY_URL, 1, "")],
    )
    with stopping(releases):
        run()
    run()
    late_download = make_download(5, JANUARY_URL, -1, "50")
    corrupt_download = {**make_download(6, JANUARY_URL, 2, ""), "body": b"<html>"}
    write_landing_file(landing, "release_archives", [late_download, corrupt_download])
    catalog_df, records_df = run()
    assert_same_rows(catalog_df, [(3, 1), (4, 0)])
    assert_same_rows(records_df, [(3, 30)])
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine").select("archive_id", "problem"),
        [(6, "bad_zip")],
    )


def test_new_file_does_not_rewrite_existing_records(spark, landing, out):
    for archive_id, url in enumerate([JANUARY_URL, FEBRUARY_URL, FEBRUARY_URL]):
        body = make_zip({"a.csv": f"employed\n{archive_id}"})
        write_landing_file(
            landing,
            "release_archives",
            [{"archive_id": archive_id, "url": url, "body": body}],
        )
        queries.stream_release_ingest(spark, "", out, landing_dir=str(landing))
    table = releases.open_record_table(spark, f"{out}/store")
    assert_same_rows(table.read().select("employed"), [(0,), (2,)])
    assert table.superseded_folders() == [f"{out}/store/records/v2/part=1-0"]


def test_superseding_a_file_rewrites_only_its_bucket(spark, landing, out, monkeypatch):
    monkeypatch.setattr(releases, "RECORDS_PER_BUCKET", 3)
    downloads = [
        {
            "archive_id": n,
            "feed_id": n % 12,
            "body": make_zip({"a.csv": f"employed\n{n}"}),
        }
        for n in range(13)
    ]
    for batch in (downloads[:12], downloads[12:]):
        write_landing_file(landing, "release_archives", batch)
        releases.ingest_releases(spark, str(landing), out)
    table = releases.open_record_table(spark, out)
    assert_same_rows(table.read().select("employed"), [(n,) for n in range(1, 13)])
    assert (
        len(table.superseded_folders())
        == 1
        < len(list(Path(out, "records", "v1").glob("part=*")))
    )


def test_daily_health_counts_each_fetch_once(spark, landing, out):
    def run():
        return fetch_health.update_health(spark, str(landing), out).drop("fetch_day")

    write_landing_file(landing, "quota_pages", [{}, {"http_status": 429}])
    run()
    write_landing_file(landing, "quota_pages", [{"http_status": None}, {}])
    write_landing_file(landing, "release_archives", [{}])
    with stopping(fetch_health):
        run()
    assert_same_rows(run(), [("quota", 4, 2, 1, 1, 0.5), ("release", 1, 0, 0, 0, 0.0)])


@pytest.mark.parametrize("lateness", [8, 1000])
def test_late_fetches_extend_and_split_outages(spark, tables, landing, out, lateness):
    rng = random.Random(lateness)
    http_statuses = [200, 500, None, 403]
    fetches = [
        make_page(
            "NSW",
            "",
            page_id=n,
            url=rng.choice("aab"),
            fetched_at=timestamp_at(n // 3),
            http_status=rng.choice(http_statuses),
        )
        for n in range(160)
    ]
    fetches.sort(key=lambda fetch: fetch["page_id"] + rng.uniform(0, lateness))
    for end in range(40, 161, 40):
        write_landing_file(landing, "program_pages", fetches[end - 40 : end])
        if end == 120:
            with stopping(outages):
                outages.update_outages(spark, str(landing), out)
        _, expected = run_sql(
            tables.put("program_pages", fetches[:end]),
            get_sql_statement("stream_outages"),
        )
        assert_same_rows(outages.update_outages(spark, str(landing), out), expected)


def test_late_fetch_does_not_rewrite_outages_of_other_urls(spark, landing, out):
    failures = [
        make_page("NSW", None, page_id=n, url="abc"[n % 3], fetched_at=timestamp_at(n))
        for n in range(6)
    ]
    for batch in (
        failures,
        [make_page("NSW", "", page_id=9, url="a", fetched_at=timestamp_at(1))],
    ):
        write_landing_file(landing, "program_pages", batch)
        outages_df = outages.update_outages(spark, str(landing), out)
    assert_same_rows(outages_df.select("url", "failure_count"), [("b", 2), ("c", 2)])
    table = outages.open_failure_run_table(spark, out)
    assert len(table.superseded_folders()) == 1
    assert sorted(Path(file).parents[1].name for file in table.read().inputFiles()) == [
        "v1",
        "v1",
        "v2",
    ]


def test_backfill_is_idempotent(spark, tables, out):
    tables.put("quota_pages", [{"fetched_at": timestamp_at(n)} for n in range(9)])
    for _ in range(2):
        assert_same_rows(
            queries.stream_fetch_health(spark, tables.path, out).select("fetches"),
            [(9,)],
        )
    assert (
        len(list(Path(out, "store", "progress", "commits").glob("[0-9]")))
        == queries.NUM_DELIVERIES
    )


def test_replay_stages_batches_without_partitioned_write(
    spark, tables, out, monkeypatch
):
    def collect_landed_ids(landing_dir):
        landed_ids.append(
            sorted(
                row.record_id
                for row in spark.read.parquet(f"{landing_dir}/eoi_records/*").collect()
            )
        )

    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("rows were sorted into folders"),
    )
    landed_ids = []
    source_dir = tables.put(
        "eoi_records", [{"loaded_at": timestamp_at(n / 7)} for n in range(9)]
    )
    runner.replay(
        {"eoi_records": read_table(spark, source_dir, "eoi_records")},
        "loaded_at",
        out,
        collect_landed_ids,
        3,
    )
    assert landed_ids == [list(range(1, last_id + 1)) for last_id in (3, 6, 9)]


def test_merge_splits_large_month_across_tasks(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    write_landing_file(
        tmp_path / "landing", "eoi_records", [{"eoi_id": n // 2} for n in range(2000)]
    )
    assert [
        row.eoi_count
        for row in eoi_counts.update_counts(spark, f"{tmp_path}/landing", out).collect()
    ] == [1000]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(out, "snapshots").rglob("*.parquet")
        )
        <= 100
    )

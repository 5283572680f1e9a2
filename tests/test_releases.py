"""Tests for discovering, extracting and reading employment releases."""

import csv
import hashlib
import io
import random
import re
import tracemalloc
from collections import defaultdict
from datetime import date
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
    make_zip,
)
from visatide.plans.releases import queries
from visatide.plans.releases.discovery import FILE_SUFFIXES, get_expected_files
from visatide.sources import zip_reader
from visatide.sources.archives import count_files
from visatide.sources.named_files import write_files
from visatide.sources.transfer import TRANSFER_BYTES, TRANSFER_SETTING
from visatide.streaming.queries import stream_release_ingest

FEBRUARY_URL = "https://feed.example/2026-03/2026-02_nero.zip"
JANUARY_URL = "https://feed.example/2026-02/2026-01_nero.zip"
FOLDERS = {"2026-03": "2026-04", "2026-02": "2026-03", "2026-01": "2026-02"}


def make_download(url, members, **overrides):
    return {"url": url, "body": make_zip(members), **overrides}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    # Synthetic test data with intentionally corrupt archives and malformed files.
    members = {
        "a.CSV": (
            '\N{BYTE ORDER MARK}employed,"state_name",region_name,note\r\n'
            '5,NSW,"x, ""y""\r\nz",n\r\n\r\n1.5,NA, 5" pipe\r\n7'
        ),
        "extra/": "",
        "extra/b.csv": 'obs_month,share,employed\n2026-02-30,abc,99999999999999999999\n2026-01-01,-0.25,-3,wide\n""\n',
        "header_only.csv": "state_name,employed\n",
        "blank.csv": "\n\n",
        "latin.csv": b"state_name\n\xe9\n",
        "unclosed.csv": 'state_name\nVIC\n"NSW',
        "notes.txt": "state_name\nno\n",
    }
    valid_zip = make_zip({"c.csv": "state_name\n" + "VIC\n" * 50})
    archives = [
        make_download(JANUARY_URL, members),
        make_download(
            JANUARY_URL, {"old.csv": "employed\n1\n"}, fetched_at=timestamp_at(-1)
        ),
        {"url": FEBRUARY_URL, "body": valid_zip[:-30]},
        {"url": FEBRUARY_URL, "body": valid_zip[:40] + b"\xff\xff" + valid_zip[42:]},
        {"url": JANUARY_URL, "body": b"<html>", "fetched_at": timestamp_at(1)},
        {"url": FEBRUARY_URL, "body": b""},
        {"url": FEBRUARY_URL, "body": None},
        {"url": FEBRUARY_URL, "body": valid_zip, "http_status": 404},
        make_download(FEBRUARY_URL, {"folder/": ""}),
        make_download(FEBRUARY_URL, {"notes.txt": ""}, feed_id=2),
        {
            "url": "https://feed.example/2026-02/2026-02_nero.zip",
            "body": valid_zip,
            "feed_id": 3,
        },
        {"url": "no path", "body": valid_zip, "feed_id": 3},
    ]
    return SourceTables(tmp_path_factory.mktemp("releases") / "tables").put(
        "release_archives", archives
    )


def read_in_fetch_order(data_dir, table_name="release_archives"):
    return sorted(
        read_rows(data_dir, table_name), key=itemgetter("fetched_at", "archive_id")
    )


def get_latest_release_links(data_dir):
    releases_by_feed = {
        archive["feed_id"]: defaultdict(dict)
        for archive in read_in_fetch_order(data_dir)
    }
    for archive in filter(by_hand.unzip, read_in_fetch_order(data_dir)):
        for release, folder in FOLDERS.items():
            for suffix in FILE_SUFFIXES:
                if archive["url"].endswith(f"/{folder}/{release}{suffix}"):
                    releases_by_feed[archive["feed_id"]][release][suffix] = archive
    latest_by_feed = {
        feed: max(releases, default=None) for feed, releases in releases_by_feed.items()
    }
    return [
        (feed, release, list(releases_by_feed[feed][release].values()))
        for feed, release in latest_by_feed.items()
    ]


def parse_or_none(parser, text):
    try:
        value = parser(text)
    except (TypeError, ValueError):
        return None
    return None if parser is int and abs(value) >= 2**63 else value


def test_unpack_archives_extracts_members_and_reports_failures(spark, data_dir):
    expected = []
    for archive in read_in_fetch_order(data_dir):
        if archive["http_status"] == 200 and archive["body"] is not None:
            files = by_hand.unzip(archive)
            rows = [
                (i, name, len(data), hashlib.sha256(data).hexdigest(), "ok")
                for i, (name, data) in enumerate(files or [])
            ]
            placeholder_row = (
                None,
                None,
                None,
                None,
                "bad_zip" if files is None else "empty",
            )
            expected += [
                (archive["archive_id"], *row) for row in rows or [placeholder_row]
            ]
    assert_same_rows(queries.unpack_archives(spark, data_dir), expected)


def test_records_are_read_by_header_name(spark, data_dir):
    expected = [
        (
            archive["archive_id"],
            member,
            record_number,
            *map(
                record.get,
                ("state_name", "zone_name", "region_name", "occupation_group"),
            ),
            parse_or_none(date.fromisoformat, record.get("obs_month")),
            parse_or_none(int, record.get("employed")),
            parse_or_none(float, record.get("share")),
        )
        for archive in read_in_fetch_order(data_dir)
        for member, _, records in by_hand.read_csv_members(archive)
        for record_number, record in enumerate(records, 1)
    ]
    assert_same_rows(queries.read_release(spark, data_dir), expected)


def test_column_types_are_inferred_from_all_values(spark, data_dir):
    type_patterns = {
        "empty": "(?!)",
        "integer": r"-?[0-9]+",
        "decimal": r"-?[0-9]+(\.[0-9]+)?",
        "text": "(?s).*",
    }
    expected = []
    for archive in read_in_fetch_order(data_dir):
        for member, header, records in by_hand.read_csv_members(archive):
            for i, name in enumerate(header):
                values = [record[name] for record in records if name in record]
                dtype = next(
                    dtype
                    for dtype, pattern in type_patterns.items()
                    if all(re.fullmatch(pattern, value) for value in values)
                )
                expected.append(
                    (
                        archive["archive_id"],
                        member,
                        i,
                        name,
                        len(values),
                        len(records) - len(values),
                        dtype,
                    )
                )
    assert_same_rows(queries.release_column_types(spark, data_dir), expected)


def reference_header_changes(archives):
    latest_headers, expected = {}, []
    for archive in archives:
        for member, new_header, _ in sorted(
            by_hand.read_csv_members(archive), key=itemgetter(0)
        ):
            key = (archive["feed_id"], re.sub(r"\d{4}-\d\d", "YYYY-MM", member.lower()))
            previous_id, old_header = latest_headers.get(key, (None, new_header))
            if old_header != new_header:
                new_cols, old_cols = dict.fromkeys(new_header), dict.fromkeys(
                    old_header
                )
                added = [name for name in new_cols if name not in old_header]
                removed = [name for name in old_cols if name not in new_header]
                reordered = [name for name in new_cols if name in old_header] != [
                    name for name in old_cols if name in new_header
                ]
                expected.append(
                    (
                        *key,
                        archive["archive_id"],
                        member,
                        previous_id,
                        added,
                        removed,
                        reordered,
                    )
                )
            latest_headers[key] = (archive["archive_id"], new_header)
    return expected


def test_schema_drift_compares_with_previous_file_of_same_kind(spark, data_dir):
    assert_same_rows(
        queries.release_schema_drift(spark, data_dir),
        reference_header_changes(read_in_fetch_order(data_dir)),
    )


def test_partner_schema_drift_detects_added_removed_and_reordered_columns(
    spark, sample_dir
):
    expected = reference_header_changes(
        read_in_fetch_order(sample_dir, "partner_archives")
    )
    assert all(any(row[column] for row in expected) for column in (-3, -2, -1))
    assert_same_rows(queries.partner_schema_drift(spark, sample_dir), expected)


def test_schema_drift_detects_renamed_and_reordered_columns(spark, tables):
    files = [
        ("2026-01_a.csv", "x,y"),
        ("2026-02_A.CSV", '"x",z'),
        ("2026-02_b.csv", "q"),
        ("2026-03_a.csv", "z,x"),
    ]
    tables.put(
        "release_archives",
        [make_download(JANUARY_URL, {name: header}) for name, header in files],
    )
    drift_df = queries.release_schema_drift(spark, tables.path).drop(
        "feed_id", "file_kind", "member"
    )
    assert_same_rows(drift_df, [(2, 1, ["z"], ["y"], False), (4, 2, [], [], True)])


def test_latest_release_skips_corrupt_archives(spark, data_dir):
    expected = [
        (
            feed,
            release,
            release is not None,
            len(archives),
            sum(len(by_hand.unzip(archive)) for archive in archives),
        )
        for feed, release, archives in get_latest_release_links(data_dir)
    ]
    assert_same_rows(queries.latest_release(spark, data_dir), expected)


def test_ingest_stores_all_records_of_latest_release(spark, data_dir):
    groups = defaultdict(list)
    for feed, release, archives in get_latest_release_links(data_dir):
        for archive in archives:
            for member, _, records in by_hand.read_csv_members(archive):
                for record in records:
                    key = (
                        feed,
                        release,
                        archive["archive_id"],
                        member,
                        record.get("state_name"),
                    )
                    groups[key].append(parse_or_none(int, record.get("employed")))
    expected = [
        (
            *key,
            len(values),
            None if set(values) == {None} else sum(filter(None, values)),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(queries.release_ingest(spark, data_dir), expected)


def read_delivered_files(spark, output_dir):
    """Return the manifest's paths by (archive, member, state, part), asserting they match the files on disk."""
    manifest = {
        Path(output_dir, row.path): row
        for row in spark.read.parquet(f"{output_dir}/file_list").collect()
    }
    assert {
        path for path in Path(output_dir, "files").rglob("*") if path.is_file()
    } == set(manifest)
    return {
        (row.archive_id, row.member, row.state_name, row.part_no): path
        for path, row in manifest.items()
    }


def reference_output_files(member, header, records, row_limit):
    record_numbers = range(1, len(records) + 1)
    if len(records) <= row_limit or "state_name" not in header:
        yield None, 1, f"{member[:-4]}.csv", record_numbers
        return
    for state in {record.get("state_name") for record in records} - {None}:
        state_record_numbers = [
            n for n in record_numbers if records[n - 1].get("state_name") == state
        ]
        stem = member[:-4] + "_" + re.sub(r"[/\\]", "-", state)
        for part, start in enumerate(range(0, len(state_record_numbers), row_limit), 1):
            yield state, part, (
                f"{stem}_part{part}.csv"
                if len(state_record_numbers) > row_limit
                else f"{stem}.csv"
            ), state_record_numbers[start:][:row_limit]


def test_release_files_preserve_member_names_and_columns(
    spark, data_dir, out, monkeypatch
):
    monkeypatch.setattr(zip_reader, "BLOCK_CHARS", 20_000)
    manifest_df = queries.release_files(spark, data_dir, out)
    expected = []
    files = read_delivered_files(spark, out)
    for feed, archive in (
        (feed, archive)
        for feed, _, archives in get_latest_release_links(data_dir)
        for archive in archives
    ):
        for member, header, records in by_hand.read_csv_members(archive):
            text = dict(by_hand.unzip(archive))[member].decode("utf-8-sig")
            source_rows = list(filter(None, csv.reader(io.StringIO(text, newline=""))))
            for state, part, name, record_numbers in reference_output_files(
                member, header, records, 1000
            ):
                key = (archive["archive_id"], member, state, part)
                record_range = record_numbers or [None]
                expected.append(
                    (
                        feed,
                        *key,
                        name,
                        header,
                        len(record_numbers),
                        record_range[0],
                        record_range[-1],
                    )
                )
                with files[key].open(encoding="utf-8", newline="") as file:
                    assert list(csv.reader(file)) == [
                        header,
                        *(source_rows[n] for n in record_numbers),
                    ]
                assert files[key].as_posix().endswith(f"/{name}")
    assert_same_rows(manifest_df, expected)


def test_release_files_prevent_name_collisions_and_path_traversal(spark, tables, out):
    states = ["a/b", "a-b", "..", "x" * 300, "a\x00b"]
    members = dict.fromkeys(
        ["m.CSV", "m_a-b.csv", "../../../../../../../up.csv", "/root.csv"], "v\n1\n"
    )
    tables.put(
        "release_archives",
        [
            make_download(
                JANUARY_URL, {"m.csv": "\n".join(["state_name", *states]), **members}
            )
        ],
    )
    assert (
        queries.release_files(spark, tables.path, out, row_limit=2).count()
        == len(read_delivered_files(spark, out))
        == 9
    )


def test_stream_keeps_latest_valid_download_per_feed_and_url(spark, data_dir):
    latest_archives = {
        (archive["feed_id"], archive["url"]): archive
        for archive in filter(by_hand.unzip, read_in_fetch_order(data_dir))
    }
    members_by_key = {
        key: by_hand.read_csv_members(archive)
        for key, archive in latest_archives.items()
    }
    expected = [
        (
            *key,
            latest_archives[key]["archive_id"],
            len(members),
            sum(len(records) for *_, records in members),
        )
        for key, members in members_by_key.items()
    ]
    assert_same_rows(stream_release_ingest(spark, data_dir), expected)


def test_release_calendar_matches_sql_on_edge_cases(spark, awkward_dir):
    assert_matches_sql(spark, awkward_dir, "release_calendar")


def test_expected_files_cross_year_boundary():
    assert list(get_expected_files(date(2026, 1, 31), 2))[::2] == [
        "/2026-02/2026-01_nero.zip",
        "/2026-01/2025-12_nero.zip",
    ]


def test_only_large_members_with_state_column_are_split(spark, tables, out):
    members = {
        "large.csv": "state_name,employed\n"
        + "NSW,1\n" * 7
        + "a/b,1\n" * 3
        + "NA,1\n" * 2,
        "at_limit.csv": "state_name,employed,note,unused\nNSW,1,kept,\n,many\nVIC,1\n",
        "zones.csv": "zone_name,employed\n" + "North,1\n" * 4,
        "latin.csv": b"\xe9",
    }
    archives = [
        make_download(JANUARY_URL, members),
        {"url": FEBRUARY_URL, "body": b"<html>"},
        {"feed_id": 2, "http_status": 404},
    ]
    tables.put("release_archives", archives)
    for _ in range(2):
        summary_df = queries.release_ingest(spark, tables.path, out, row_limit=3)
    assert_same_rows(
        summary_df.select("member", "state_name", "row_count"),
        [("large.csv", "NSW", 7), ("large.csv", "a/b", 3), ("zones.csv", None, 4)]
        + [("at_limit.csv", state, 1) for state in ("NSW", None, "VIC")],
    )

    assert {
        path.name: path.read_text()
        for path in read_delivered_files(spark, out).values()
    } == {
        "large_NSW_part1.csv": "state_name,employed\n" + "NSW,1\n" * 3,
        "large_NSW_part2.csv": "state_name,employed\n" + "NSW,1\n" * 3,
        "large_NSW_part3.csv": "state_name,employed\nNSW,1\n",
        "large_a-b.csv": "state_name,employed\n" + "a/b,1\n" * 3,
        **{name: members[name] for name in ("at_limit.csv", "zones.csv")},
    }
    assert collect_tuples(
        spark.read.parquet(f"{out}/null_states").select("member", "record_count")
    ) == [("large.csv", 2)]
    assert collect_tuples(
        spark.read.parquet(f"{out}/unreadable_members").select("problem")
    ) == [("not_utf8",)]
    assert collect_tuples(
        spark.read.parquet(f"{out}/unreadable_archives").select("archive_id")
    ) == [(2,)]
    assert collect_tuples(spark.read.parquet(f"{out}/feeds_without_release")) == [(2,)]


def test_zip_folder_members_are_stored_byte_for_byte(spark, tmp_path, out):
    content = random.Random(1).randbytes(2 * zip_reader.BLOCK_CHARS + 5)
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips" / "good.ZIP").write_bytes(make_zip({"data.bin": content}))
    (tmp_path / "zips" / "bad.zip").write_bytes(b"not an archive")
    members_df = queries.unpack_archives(
        spark, "", out, zip_folder=str(tmp_path / "zips")
    )
    assert_same_rows(
        members_df.select("member", "outcome"), [("data.bin", "ok"), (None, "bad_zip")]
    )
    chunks = (
        spark.read.parquet(f"{out}/members/verdict=accepted")
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.content for chunk in chunks) == content
    assert chunks[0].url.endswith("good.ZIP")


@pytest.mark.parametrize("block_chars", [1, 2, 3, 7, 64])
@pytest.mark.parametrize("buffered_bytes", [0, 1 << 20])
def test_blocks_align_with_record_boundaries(monkeypatch, block_chars, buffered_bytes):
    monkeypatch.setattr(zip_reader, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(zip_reader, "MOST_BUFFERED_BYTES", buffered_bytes)
    rng = random.Random(block_chars)
    rows = [
        ["".join(rng.choices('ab,"\r\n\xe9', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    records = []
    for block in zip_reader.record_blocks(make_zip({"a.csv": buffer.getvalue()})):
        assert (block["record_count"], block["records_before"]) == (
            len(rows) - 1,
            len(records),
        )
        records += block["records"]
    assert list(csv.reader(records)) == rows[1:]


def test_large_member_is_not_fully_loaded_into_memory():
    text = "state_name,employed\n" + "VIC,12345678901\n" * 1_000_000
    body = make_zip({"a.csv": text})
    tracemalloc.start()
    try:
        record_count = sum(
            len(block["records"]) for block in zip_reader.record_blocks(body)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert record_count == 1_000_000 and peak_bytes < len(text)


def test_archives_and_files_are_transferred_to_python_in_bounded_batches(spark, out):
    read_session = spark.newSession()
    write_session = spark.newSession()
    count_files(
        read_session.sql("SELECT 1 AS archive_id, binary('') AS body")
    ).collect()
    write_files(
        write_session.sql("SELECT 'a.csv' AS path, 'a' AS text"), out, "path", "text"
    )
    assert (
        read_session.conf.get(TRANSFER_SETTING)
        == write_session.conf.get(TRANSFER_SETTING)
        == str(TRANSFER_BYTES)
    )

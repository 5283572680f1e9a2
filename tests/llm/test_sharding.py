import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, records
from tests.support import read_rows, collect_tuples
from visatide.llm.queries import rendezvous_shards
from visatide.llm.sharding import assign_shards, rendezvous_shard, write_shards


def assert_slots_are_contiguous(rows):
    sizes = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (s, slot) for s in sizes for slot in range(sizes[s])
    }


def test_assigns_shard_and_slot_to_every_document(spark, sample_dir):
    rows = records(rendezvous_shards(spark, sample_dir))
    encoded_texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample_dir, "documents")
    }
    assert list(rows[0]) == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"], row["law"]) for row in rows
    ) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in sorted(encoded_texts.items())
    ]
    assert {row["shard"] for row in rows} == set(range(24))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {24}
    assert_slots_are_contiguous(rows)


def test_distribution_matches_weights_and_resharding_moves_minimal_keys(spark):
    layouts = [1, 2, 5], [1, 2, 5, 2], [1, 0, 5]
    rows = collect_tuples(
        spark.range(40_000).select(
            *(rendezvous_shard(F.col("id"), weights) for weights in layouts)
        )
    )
    for layout_index, weights in enumerate(layouts):
        counts = Counter(row[layout_index] for row in rows)
        shares = [counts[shard] / len(rows) for shard in range(len(weights))]
        assert shares == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(
        after_add in (shard, 3) and (after_remove == shard or shard == 1)
        for shard, after_add, after_remove in rows
    )


def test_edge_case_assignments_are_independent_of_input_order(spark, out):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (3, "y"),
        (4, "é" * 500_000),
    ]
    first_run = records(write_shards(make_documents_df(spark, rows), out, [1, 1]))
    second_run = records(
        write_shards(make_documents_df(spark, rows[::-1], 5), out, [1, 1])
    )

    assert Counter((row["doc_id"], row["text"]) for row in first_run) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert_slots_are_contiguous(first_run)
    assert len({(row["doc_id"], row["shard"]) for row in first_run}) == 5
    assert sorted(first_run, key=repr) == sorted(second_run, key=repr)
    assert {folder.name for folder in Path(out).glob("shard=*")} == {
        f"shard={row['shard']}" for row in first_run
    }


def test_accepts_empty_input_but_rejects_empty_weights(spark):
    assert records(assign_shards(make_documents_df(spark, []), [1])) == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), [])

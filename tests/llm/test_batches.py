import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import collect_tuples
from visatide.llm.batches import (
    TRANSFER_BYTES,
    TRANSFER_SETTING,
    by_bytes,
    by_groups,
    map_stream,
)

TEXT_BYTES = 10_000


def get_batch_lengths(spark, num_rows: int) -> list[int]:
    texts_df = spark.range(num_rows, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )
    lengths_df = map_stream(
        texts_df,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    return [length for (length,) in collect_tuples(lengths_df)]


def test_map_stream_delivers_all_rows_in_size_limited_batches(spark):
    lengths = get_batch_lengths(spark.newSession(), 2000)
    assert sum(lengths) == 2000 and max(lengths) <= TRANSFER_BYTES // TEXT_BYTES + 1


def test_map_stream_respects_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(TRANSFER_SETTING, "32m")
    assert get_batch_lengths(session, 2000) == [2000]


def test_oversized_text_gets_its_own_batch():
    batch = pa.record_batch({"text": ["ab", "", "cd", "far too long", "e"]})
    chunks = by_bytes("text", 4)([batch, batch[:0]])
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        ["ab", "", "cd"],
        ["far too long"],
        ["e"],
    ]


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3, 4])
    ]
    assert [chunk["key"].to_pylist() for chunk in by_groups("key")(batches)] == [
        [1],
        [2, 2, 2, 2, 3],
        [4],
    ]

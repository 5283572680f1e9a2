"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

import pyarrow as pa

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "n key row size kept host spans words bits word c0 count line path score shard slot copies draw dropped a.b"
).split()

_SYLLABLES = "ka lo mi ra ten sul vé do pin ux ber ño sta qui fal gro".split()


def generate_words(seed, num_words: int) -> list[str]:
    """Generate ``num_words`` random words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words: int = 60) -> str:
    return " ".join(generate_words(seed, num_words))


def make_documents_table(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, (*row, "site"))) for row in rows], SCHEMA
    )


def make_documents_df(spark, rows, num_partitions: int = 2):
    """Build a documents DataFrame from ``rows``, adding every column in ``CONFLICTING_COLUMNS``."""
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df) -> dict:
    return {row["doc_id"]: row for row in records(df)}


def collect_filtered_ids(df) -> list:
    """Assert that a filter preserved its input columns, then return the sorted document IDs, nulls first."""
    rows = records(df)
    assert df.columns == [*SCHEMA.names, *CONFLICTING_COLUMNS]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(
        (row["doc_id"] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, generate_text
from tests.support import setting, read_rows, collect_tuples
from visatide.llm import pfor
from visatide.llm.queries import packed_tokens
from visatide.llm.token_store import read_token_range, read_tokens, write_tokens
from visatide.llm.tokenizing import Encoder

FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0\u2003\u2029\u3000.,!'7_é×èßЖ語😀",
    "the",
    "Word",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def load(filename):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


@pytest.fixture(scope="module")
def byte_bpe():
    return load("byte_bpe_50k.json")


def encode_token_bytes(tokenizer, text, *suffix_ids):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 40) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1), max_size=60
    ),
    st.integers(1, 12),
    st.sampled_from([0, 0.5, 0.9, 1]),
    st.data(),
)
def test_pfor_round_trips_any_range(values, repeats, percentile, data):
    values = np.repeat(np.array(values, np.uint32), repeats)
    start = data.draw(st.integers(0, len(values)))
    end = data.draw(st.integers(start, len(values)))
    packed = pfor.encode(values, percentile)
    assert pfor.decode(*packed, 0, len(values)).tolist() == values.tolist()
    assert pfor.decode(*packed, start, end).tolist() == values[start:end].tolist()


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = np.array([1000, 1001] * 64 + [7] * 128)
    values[5] = 1001 + (0x0302 << 1)
    data, block_starts = pfor.encode(values)
    first_block = (
        (1000).to_bytes(4, "little")
        + bytes([1, 1, 2])
        + b"\xaa" * 16
        + bytes([5, 2, 3])
    )
    assert data.tobytes() == first_block + bytes([7, 0, 0, 0, 0, 0, 0])
    assert block_starts.tolist() == [0, len(first_block)]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(byte_bpe, texts):
    tokenizer, encoder = byte_bpe
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_bytes(tokenizer, text) for text in texts
    ]


def test_non_ascii_letter_classification_matches_tokenizer(byte_bpe):
    tokenizer, encoder = byte_bpe
    text = "".join(
        f" a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x80, 0x500)
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [
        encode_token_bytes(tokenizer, text)
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer, encoder = load("word_bpe_49k.json")
    texts = ["Two  Words.\n", "", "é"]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_bytes(tokenizer, text) for text in texts
    ]


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir, byte_bpe):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_bytes = encode_token_bytes(byte_bpe[0], row["text"], 0)
        expected.append(
            (row["doc_id"], start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        start += len(token_bytes) // 4
    assert sorted(collect_tuples(packed_tokens(spark, sample_dir))) == expected


def test_edge_case_rows_range_reads_and_overwrite(spark, out, byte_bpe):
    rows = [
        (None, "no id"),
        (-3, None),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (5, generate_text(1, 50_000)),
        (9, "end"),
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        write_tokens(make_documents_df(spark, rows[::-1]), out)
    expected = [encode_token_bytes(byte_bpe[0], text, 0) for _, text in rows]
    stream = b"".join(expected)

    stored = collect_tuples(read_tokens(spark, out).orderBy("start"))
    assert [(row[0], row[3]) for row in stored] == [
        (row[0], token_bytes) for row, token_bytes in zip(rows, expected)
    ]
    assert all(
        stream[4 * start : 4 * (start + count)] == token_bytes
        for _, start, count, token_bytes in stored
    )
    for start, end in [(3, 70_001), (len(stream) // 4 - 5, 10**9), (10**9, 10**10)]:
        chunks = sorted(collect_tuples(read_token_range(spark, out, start, end)))
        assert (
            b"".join(token_bytes for _, token_bytes in chunks)
            == stream[4 * start : 4 * end]
        )

    write_tokens(make_documents_df(spark, []), out)
    assert collect_tuples(read_tokens(spark, out)) == []

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    make_documents_df,
    collect_filtered_ids,
    generate_words,
    generate_text,
)
from tests.support import run_sql, read_rows, collect_tuples
from visatide.catalog import get_sql_statement
from visatide.llm import queries
from visatide.llm.decontamination import drop_contaminated, find_contamination
from visatide.llm.ragged import lengths_to_offsets
from visatide.llm.wu_manber import PatternSet


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(texts: dict, items: list) -> list[tuple]:
    ngram_index, rows = defaultdict(set), []
    for item_id, words in (
        (item_id, split(text)) for item_id, text in items if split(text)
    ):
        for start in range(max(len(words) - 12, 1)):
            ngram_index[words[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in sorted(
        (doc_id, split(text)) for doc_id, text in texts.items()
    ):
        matches = [
            (i, words[i : i + n])
            for n in lengths
            for i in range(len(words))
            if words[i : i + n] in ngram_index
        ]
        hits = sorted(
            {start + k for start, ngram in matches for k in range(len(ngram))}
        )
        item_ids = sorted(
            {str(item) for _, ngram in matches for item in ngram_index[ngram] - {None}}
        )
        rows.append(
            (
                doc_id,
                len(words),
                hits,
                item_ids,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return rows


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0abcdefgh\xff"])
def test_pattern_set_finds_all_occurrences(alphabet):
    rng = random.Random(0)
    text = bytes(rng.choices(alphabet, k=5000))
    patterns = {
        text[start : start + rng.randint(1, 90)]
        for start in [0, *rng.sample(range(5000), 60)]
    }
    patterns |= {text[-70:], text[-70:] + b"\0", text[:80] + b"!", text + b"a"}
    pattern_list = list(patterns)
    offsets = lengths_to_offsets([len(pattern) for pattern in pattern_list])
    matcher = PatternSet(b"".join(pattern_list), offsets[:-1], offsets[1:])
    expected = [
        (i, n)
        for i in range(len(text))
        for n, pattern in enumerate(pattern_list)
        if text.startswith(pattern, i)
    ]
    assert sorted(matcher.occurrences(text)) == expected
    assert list(matcher.occurrences(b"")) == []


def test_contamination_matches_sql_and_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    actual = sorted(collect_tuples(queries.benchmark_contamination(spark, sample_dir)))
    statement = get_sql_statement("benchmark_contamination", [queries])
    assert actual == sorted(
        run_sql(sample_dir, statement, ["documents", "benchmark"])[1]
    )
    assert actual == [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, num_words, hits, ids, contaminated in reference_contamination(
            texts, items
        )
    ]


def test_handles_edge_cases_short_items_and_multiple_passes(spark):
    question = generate_words("question", 20)
    ngram = " ".join(question[3:16])
    items = [
        (9, " ".join(question)),
        (10, ngram),
        (10, ngram),
        (2, "Élan!"),
        (None, "x y"),
        (3, None),
        (4, "?!"),
    ]
    texts = {
        1: None,
        2: "",
        3: f"{generate_text(3, 247)} {ngram}",
        4: f"{ngram} {generate_text(4, 248)}",
        5: "Élan, élan ÉLAN",
    }
    texts |= {
        6: "_,\n".join(question).title(),
        7: " ".join(question[:12]),
        8: " ".join(question[12:]),
        9: "X-y xx y",
    }
    texts |= {10: f"{generate_text(10, 300_000)} {ngram}", 11: f"x{ngram}"}
    docs = make_documents_df(spark, [*texts.items(), (3, texts[3]), (None, ngram)])
    expected = reference_contamination(texts, items)

    assert (
        sorted(
            collect_tuples(
                find_contamination(
                    docs, make_benchmark_df(spark, items), item_bytes_per_pass=120
                )
            )
        )
        == expected
    )
    assert collect_filtered_ids(
        drop_contaminated(docs, make_benchmark_df(spark, items))
    ) == [row[0] for row in expected if not row[-1]]
    assert [row[-1] for row in expected if row[0] in (3, 4)] == [True, False]


def test_handles_empty_benchmark_and_empty_input(spark):
    assert collect_tuples(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 2, [], [], False)]
    assert (
        collect_tuples(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )

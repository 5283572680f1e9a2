import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    records,
    generate_text,
    split_words,
)
from tests.support import read_rows
from visatide.llm import passages
from visatide.llm.passages import remove_repeated_passages
from visatide.llm.queries import repeated_passages


def reference_passage_dedup(texts: dict, length: int) -> dict:
    window_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id, words in sorted(
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        for start in range(len(words) - length + 1):
            window_index[hash(tuple(words[start : start + length]))].append(
                (doc_id, start)
            )
    for occurrences in (
        occurrences for occurrences in window_index.values() if len(occurrences) > 1
    ):
        for rank, (doc_id, start) in enumerate(occurrences):
            repeated[doc_id].update(range(start, start + length))
            removed[doc_id].update(range(start, start + length) if rank else ())

    def get_remaining_text(doc_id):
        leading_space, *spaced_words = re.findall(
            r"\A\s*|\S+\s*", texts[doc_id] or "", re.ASCII
        )
        return leading_space + "".join(
            word for i, word in enumerate(spaced_words) if i not in removed[doc_id]
        )

    return {
        doc_id: (
            len(split_words(texts[doc_id])),
            len(repeated[doc_id]),
            len(removed[doc_id]),
            get_remaining_text(doc_id),
        )
        for doc_id in texts
    }


def collect_results(df) -> dict:
    columns = ("n_words", "n_repeated_words", "n_removed_words", "text")
    return {
        doc_id: tuple(row[column] for column in columns)
        for doc_id, row in collect_by_id(df).items()
    }


def test_passage_dedup_matches_brute_force_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert collect_results(
        repeated_passages(spark, sample_dir)
    ) == reference_passage_dedup(texts, 50)


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abcdefghijklmnopqrstuvwxyz"), (7, "abcd"), (14, "ab")]
)
def test_finds_matches_between_non_adjacent_suffixes(
    spark, monkeypatch, length, alphabet
):
    monkeypatch.setattr(passages, "_SUFFIXES_PER_RUN", 5)
    rng = random.Random(length)
    texts = {
        doc_id: " ".join(rng.choices(alphabet, k=rng.randint(0, 70)))
        for doc_id in rng.sample(range(999), 80)
    }
    assert collect_results(
        remove_repeated_passages(make_documents_df(spark, texts.items()), length)
    ) == reference_passage_dedup(texts, length)


def test_edge_case_rows_and_minimum_passage_length(spark):
    min_length_text = generate_text("a", 50)
    short_text = generate_text("b", 49)
    long_text = generate_text("c", 70_000)
    texts = {
        1: None,
        2: "",
        3: f"{min_length_text} x {short_text}",
        4: f" é\n{min_length_text.replace(' ', '  ')}\ty {short_text}",
    }
    texts |= {
        5: generate_text(5, 80),
        6: "echo " * 200,
        7: long_text,
        8: f"before {long_text}",
    }
    rows = records(
        deduped_df := remove_repeated_passages(
            make_documents_df(
                spark, [*texts.items(), (5, texts[5]), (None, min_length_text)]
            )
        )
    )

    assert collect_results(deduped_df) == reference_passage_dedup(texts, 50)
    assert sorted(row["doc_id"] for row in rows) == [1, 2, 3, 4, 5, 5, 6, 7, 8]
    removed_spans = {
        row["doc_id"]: [tuple(span.values()) for span in row["removed"]]
        for row in rows
        if row["removed"]
    }
    assert removed_spans == {4: [(1, 51)], 6: [(1, 200)], 8: [(1, 70_001)]}


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_passages(make_documents_df(spark, []))) == []

from collections import Counter

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    collect_filtered_ids,
    generate_words,
    records,
    generate_text,
    split_words,
)
from tests.support import read_rows
from visatide.llm.host_rules import drop_low_quality, evaluate_documents
from visatide.llm.queries import host_quality_rules

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words, text = split_words(text), text or ""
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return [
        len(words),
        sum(len(word.decode()) for word in words),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def test_metrics_match_python_reference(spark, sample_dir):
    result_df = host_quality_rules(spark, sample_dir)
    assert result_df.columns[:8] == ["doc_id", *METRIC_COLUMNS, "kept"]
    actual = {
        doc_id: [row[name] for name in METRIC_COLUMNS]
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == {
        row["doc_id"]: reference_metrics(row["text"])
        for row in read_rows(sample_dir, "documents")
    }


def test_handles_edge_cases_and_boundary_values(spark):
    repeated_ngram = "a b c d e " * 2
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a " * 6,
        "x\n \nx\n \nx\r\n",
        "😀\xa0é <b>",
        generate_text(1, 10),
        generate_text(2, 9),
    ]
    texts += [
        repeated_ngram + generate_text(3, 40),
        repeated_ngram + generate_text(3, 39),
        " | ".join(generate_words(4, 30)),
        generate_text(5, 60_000) + " a" * 9,
    ]
    # Use a null source: most of these texts fail the rules, so a shared host would be blocked.
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*enumerate(texts), (6, texts[6]), (None, generate_text(6))]
    ]
    evaluated_rows = records(evaluate_documents(make_documents_df(spark, rows)))

    assert Counter(row["doc_id"] for row in evaluated_rows) == Counter(
        row[0] for row in rows
    )
    text_by_id = {row[0]: row[1] for row in rows}
    for row in evaluated_rows:
        assert [row[name] for name in METRIC_COLUMNS] == reference_metrics(
            text_by_id[row["doc_id"]]
        )
    assert {row["doc_id"] for row in evaluated_rows if row["kept"]} == {6, 8, 11, None}
    assert [row["failed_rules"] for row in evaluated_rows if row["doc_id"] == 10] == [
        ["symbols"]
    ]
    assert collect_filtered_ids(drop_low_quality(make_documents_df(spark, rows))) == [
        6,
        6,
        8,
        11,
    ]


def test_blocks_host_only_with_sufficient_evidence(spark):
    hosts = {f"good{n}.example": (30, n % 4) for n in range(30)}
    hosts |= {
        "https://WWW.Spam.example/a?b": (30, 27),
        "new.example": (3, 2),
        None: (30, 29),
    }
    doc_specs = [
        (host, n < num_failing)
        for host, (num_docs, num_failing) in hosts.items()
        for n in range(num_docs)
    ]
    rows = [
        (n, "buy now" if fails else generate_text(n, 12), host)
        for n, (host, fails) in enumerate(doc_specs)
    ]
    valid_by_host = {
        row["host"]: row
        for row in records(evaluate_documents(make_documents_df(spark, rows)))
        if not row["failed_rules"]
    }

    assert {host for host, row in valid_by_host.items() if not row["kept"]} == {
        "spam.example"
    }
    assert (
        0.08
        < valid_by_host["new.example"]["host_rate"]
        < 0.5
        < valid_by_host["spam.example"]["host_rate"]
        < 0.9
    )
    assert 0 < valid_by_host["good0.example"]["host_rate"] < 0.08


def test_identical_hosts_get_the_global_failure_rate(spark):
    rows = [
        (n, generate_text(n, 12 if n % 5 else 2), f"host{n // 10}") for n in range(40)
    ]
    assert [
        row["host_rate"]
        for row in records(evaluate_documents(make_documents_df(spark, rows)))
    ] == pytest.approx([0.2] * 40)


def test_handles_empty_input(spark):
    assert collect_filtered_ids(drop_low_quality(make_documents_df(spark, []))) == []

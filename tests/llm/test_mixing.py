from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    collect_filtered_ids,
    records,
    split_words,
)
from tests.support import read_rows
from visatide.llm.mixing import MixConfig, mix_sources, plan_mix
from visatide.llm.queries import source_mix


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return targets


def assert_meets_targets(rows: list[dict]) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in rows:
        sizes[row["source"]] += row["size"]
        rows_by_source[row["source"]].append(row)
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        copies = [row["copies"] for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_source_totals_are_within_half_a_document_of_target(spark, sample_dir):
    rows = records(source_mix(spark, sample_dir))
    word_counts = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_rows(sample_dir, "documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        word_counts.items()
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_meets_targets(rows)


def test_meets_targets_with_cascading_caps_and_source_skew(spark):
    counts = {"Z": 9000, "a": 10, "é": 900, "￿": 0, "😀": 1500, None: 700, "": 40}
    rows = [
        (source, "one two") for source, count in counts.items() for _ in range(count)
    ]
    rows += [("￿", None), ("￿", ""), ("a", " ")]
    plan = records(
        plan_mix(
            make_documents_df(
                spark, [(n, text, source) for n, (source, text) in enumerate(rows)]
            )
        )
    )
    assert len(plan) == len(rows)
    assert_meets_targets(plan)


def test_samples_are_nested_and_independent_of_partitioning(spark):
    rows = [(n, "word " * (n % 17), "abc"[n % 3]) for n in range(300)]

    def get_copy_counts(budget, num_partitions):
        plan_df = plan_mix(
            make_documents_df(spark, rows, num_partitions),
            MixConfig({"a": 1, "b": 3}, budget),
        )
        return Counter(
            {doc_id: row["copies"] for doc_id, row in collect_by_id(plan_df).items()}
        )

    small_sample = get_copy_counts(0.3, 1)
    large_sample = get_copy_counts(0.6, 2)
    assert small_sample < large_sample == get_copy_counts(0.6, 5)
    assert not any(large_sample[n] for n in range(2, 300, 3))


def test_upsamples_rows_according_to_plan(spark):
    rows = [
        (1, "x " * 200_000, "big"),
        (2, "x", "small"),
        (2, "x", "small"),
        (None, "x", "small"),
    ]
    assert (
        collect_filtered_ids(mix_sources(make_documents_df(spark, rows)))
        == [None] * 3 + [1] + [2] * 6
    )


def test_handles_empty_input_null_text_and_invalid_weights(spark):
    assert collect_filtered_ids(mix_sources(make_documents_df(spark, []))) == []
    assert [
        (row["target"], row["copies"])
        for row in records(plan_mix(make_documents_df(spark, [(1, None)])))
    ] == [(0, 0)]
    with pytest.raises(ValueError):
        MixConfig([1, -1])

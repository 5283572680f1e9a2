import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    make_documents_df,
    collect_filtered_ids,
    generate_words,
    generate_text,
    split_words,
)
from tests.support import read_rows, collect_tuples
from visatide.llm import chosen_path, links
from visatide.llm.chosen_path import SimilarityConfig
from visatide.llm.near_duplicates import drop_near_duplicates, find_similarity_classes
from visatide.llm.queries import near_duplicate_classes


def reference_similarity_classes(texts: dict) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, words in sorted(
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        shingles[doc_id] = {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, 1) if words else 0)
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    adjacency = {doc_id: set() for doc_id in shingles}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            adjacency[a].add(b)
            adjacency[b].add(a)
    components = {}
    for doc_id in shingles:
        frontier = {doc_id}
        while frontier := frontier - components.keys():
            components |= dict.fromkeys(frontier, doc_id)
            frontier = set().union(*(adjacency[other] for other in frontier))
    return [
        (
            doc_id,
            components[doc_id],
            len(neighbours),
            min(
                other
                for other in {doc_id, *neighbours}
                if shingles[other] == shingles[doc_id]
            ),
        )
        for doc_id, neighbours in adjacency.items()
    ]


def test_similarity_classes_match_all_pairs_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert sorted(
        collect_tuples(near_duplicate_classes(spark, sample_dir))
    ) == reference_similarity_classes(texts)


def test_finds_all_edges_in_dense_clusters_chains_and_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(links, "_SETS_PER_BLOCK", 16)
    monkeypatch.setattr(chosen_path, "_SETS_PER_TASK", 60)
    rng = random.Random(0)
    cluster_words = generate_words("crowd", 120)
    chain_words = generate_words("chain", 900)
    dense_cluster = [
        " ".join(
            f"changed{n}" if i in positions else word
            for i, word in enumerate(cluster_words)
        )
        for n, positions in enumerate(
            rng.sample(range(120), rng.randint(0, 2)) for _ in range(90)
        )
    ]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 700, 10)]
    boilerplate = [
        f"{generate_text('notice', 50)} {generate_text(n, 30)}" for n in range(150)
    ]
    texts = dict(
        zip(rng.sample(range(-500, 500), 310), dense_cluster + chain + boilerplate)
    )

    classes_df = find_similarity_classes(
        make_documents_df(spark, texts.items()), SimilarityConfig(bucket_limit=24)
    )
    assert sorted(collect_tuples(classes_df)) == reference_similarity_classes(texts)


def test_links_dense_cluster_core_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(links, "_SETS_PER_BLOCK", 16)
    monkeypatch.setattr(links, "similarities", None)
    rows = [(n, f"{generate_text('form', 100)} serial {n // 2}") for n in range(600)]
    classes_df = find_similarity_classes(make_documents_df(spark, rows))
    assert sorted(collect_tuples(classes_df)) == [
        (n, 0, 599, n - n % 2) for n in range(600)
    ]


def test_empty_blocks_add_no_edges(spark, monkeypatch):
    # Each document pair is assigned two blocks; for about half of the pairs, one block is empty.
    monkeypatch.setattr(links, "_SHINGLES_PER_BLOCK", 100)
    texts = {n: generate_text(n // 2, 100) + " more" * (n % 2) for n in range(24)}
    assert sorted(
        collect_tuples(find_similarity_classes(make_documents_df(spark, texts.items())))
    ) == reference_similarity_classes(texts)


def test_handles_edge_cases_and_pair_at_similarity_threshold(spark):
    base_words = generate_words(1, 55)
    long_text = generate_text(2, 80_000)
    texts = dict(
        enumerate([None, "", " ", "hi", "hi\n", "Hi", long_text, long_text + " more"])
    )
    texts |= {
        10: " ".join(base_words[:44]),
        11: " ".join(base_words[:54]),
        12: generate_text(3, 44),
        13: generate_text(3, 55),
    }
    docs = make_documents_df(
        spark, [*texts.items(), (5, "Hi"), (4, "hi\n"), (10, texts[10]), (None, "hi")]
    )

    assert sorted(
        collect_tuples(find_similarity_classes(docs))
    ) == reference_similarity_classes(texts)
    assert collect_filtered_ids(drop_near_duplicates(docs)) == [
        0,
        1,
        2,
        3,
        5,
        6,
        10,
        12,
        13,
    ]


def test_run_count_increases_with_path_depth_and_recall():
    assert SimilarityConfig().runs(1) == 5
    assert (
        SimilarityConfig(recall=0.9).runs(10)
        < SimilarityConfig().runs(10)
        < SimilarityConfig().runs(30)
    )
    assert SimilarityConfig(threshold=1).runs(30) == 1
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)


def test_handles_empty_input(spark):
    assert collect_tuples(find_similarity_classes(make_documents_df(spark, []))) == []

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_words,
    records,
    generate_text,
)
from tests.support import read_rows
from visatide.llm.neighbour_vote import fit_neighbours, score_documents, count_terms
from visatide.llm.queries import quality_scores


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_spam(seed) -> str:
    return "$$$ ".join(generate_words(seed, 60))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_held_out_accuracy(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    scored = collect_by_id(quality_scores(spark, sf_dir))
    for doc_id, row in scored.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] == is_held_out(doc_id)
    held_out_rows = [
        row for row in read_rows(sf_dir, "labels") if is_held_out(row["doc_id"])
    ]
    for label in (0, 1):
        predictions = [
            scored[row["doc_id"]]["predicted"]
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    sf_dir = data_root / "sf0.001"
    labels = read_rows(str(sf_dir), "labels")
    flipped_labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts_only = pq.read_table(sf_dir / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == collect_by_id(
        quality_scores(spark, str(sf_dir))
    )


def test_blockwise_knn_scores_match_brute_force(spark):
    texts = [generate_spam(n) if n % 3 == 0 else generate_text(n) for n in range(400)]
    docs = make_documents_df(spark, enumerate(texts), 1)
    model = fit_neighbours(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(400)]), most_examples=90
    )
    assert len(model.labels) == 90

    embeddings = (np.sqrt(count_terms(pa.array(texts))) * model.term_weights).astype(
        float
    ) @ model.axes
    cosine_similarities = (
        embeddings
        / np.linalg.norm(embeddings, axis=1, keepdims=True)
        @ model.examples.T
    )
    scored = collect_by_id(score_documents(docs, model, neighbours=7))
    for doc_id, row in enumerate(cosine_similarities):
        top_k_mask = row >= np.sort(row)[-7] - 1e-6
        assert scored[doc_id]["score"] == pytest.approx(
            np.average(model.labels[top_k_mask], weights=row[top_k_mask]), abs=1e-4
        )


def test_handles_edge_cases_and_tied_neighbours(spark):
    rows = [(n, generate_text(n)) for n in range(6)] + [
        (n, generate_spam("same")) for n in range(6, 10)
    ]
    rows += [
        (20, None),
        (21, ""),
        (22, generate_text(22, 60_000)),
        (None, generate_text(0)),
        (0, generate_text(0)),
    ]
    labels = [(n, int(n <= 6)) for n in range(10)] + [
        (0, 1),
        (20, None),
        (None, 0),
        (99, 0),
    ]
    docs = make_documents_df(spark, rows)
    scored = records(
        score_documents(
            docs, fit_neighbours(docs, make_labels_df(spark, labels)), neighbours=1
        )
    )

    expected = (
        dict.fromkeys([*range(6), 22, None], 1)
        | dict.fromkeys(range(6, 10), 0.25)
        | {20: 0.7, 21: 0.7}
    )
    assert len(scored) == len(rows)
    assert {row["doc_id"]: row["score"] for row in scored} == pytest.approx(expected)


def test_handles_empty_labels_and_empty_input(spark):
    model = fit_neighbours(make_documents_df(spark, []), make_labels_df(spark, []))
    assert records(score_documents(make_documents_df(spark, [(1, "text")]), model)) == [
        {"doc_id": 1, "score": 0.5}
    ]
    assert records(score_documents(make_documents_df(spark, []), model)) == []

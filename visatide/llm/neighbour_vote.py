"""A k-nearest-neighbour (k-NN) document quality classifier in a latent semantic space.

Documents are TF-IDF vectors of hashed terms. A truncated singular value decomposition of the labelled examples gives
the latent space (Deerwester et al., 1990). The example vectors are broadcast, and each task multiplies blocks of
documents by all of them, so the neighbour search is exact and the corpus is never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.llm.batches import (
    binaries_of,
    by_bytes,
    bytes_of,
    map_batches,
    map_stream,
)
from visatide.llm.columns import doc_id, doc_text, select_docs_with_id
from visatide.llm.ragged import mix64, lengths_to_row_ids, hash_ranges, concat_ranges
from visatide.llm.shared import broadcast_factory
from visatide.llm.words import Words

MAX_EXAMPLES = 8192

# Features are hashed words, hashed word shapes, and counts of distinct and repeated word trigrams within a text.
_WORD_TERMS, _SHAPE_TERMS = 766, 256
_NUM_FEATURES = _WORD_TERMS + _SHAPE_TERMS + 2

# Word shapes map uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(0x80, 0x100)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
    ),
    np.uint8,
)

_DOCUMENTS_PER_BLOCK = 128

# Floating-point tolerance: similarities closer than this are treated as equal.
_EPSILON = 1e-6


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model: IDF term weights, latent ``axes``, and the training examples' unit vectors and labels."""

    term_weights: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each text's nearest examples, including ties with the k-th."""
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        kth = -min(neighbours, len(self.labels))
        vectors = _l2_normalize(
            _compute_tfidf(count_terms(texts), self.term_weights) @ self.axes
        )
        for start in range(0, len(texts) if kth else 0, _DOCUMENTS_PER_BLOCK):
            block = slice(start, start + _DOCUMENTS_PER_BLOCK)
            cosines = vectors[block] @ self.examples.T
            min_cosines = np.maximum(
                np.partition(cosines, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
            )
            rows, cols = np.divmod(
                np.flatnonzero(cosines >= min_cosines), len(self.labels)
            )
            weights = cosines[rows, cols].astype(np.float64)
            votes, total_weight = (
                np.bincount(rows, w, len(cosines))
                for w in (weights * self.labels[cols], weights)
            )
            np.divide(votes, total_weight, out=scores[block], where=total_weight > 0)
        return scores


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 48,
    most_examples: int = MAX_EXAMPLES,
) -> NeighbourModel:
    """Fit a k-NN model on ``labels``, which has a ``doc_id`` and a ``label`` between 0 and 1.

    IDF weights are computed over all of ``docs``. At most ``most_examples`` labelled documents are sampled by id hash,
    which bounds the data collected and broadcast. Null labels and labels with no matching document are ignored, and
    multiple labels for the same document are averaged.
    """
    avg_labels = (
        labels.select(doc_id(), F.col("label").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label"))
    )
    matched_labels = avg_labels.toDF("doc_id", "label").join(
        docs.select(doc_id()), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        most_examples
    )

    def count_batch_terms(batch: pa.RecordBatch) -> list:
        counts = binaries_of(
            count_terms(batch["text"]).ravel(),
            np.arange(len(batch) + 1) * _NUM_FEATURES,
        )
        return [batch["doc_id"], batch["label"], counts]

    labelled_docs = select_docs_with_id(docs).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    term_counts = map_batches(
        labelled_docs,
        count_batch_terms,
        "doc_id long, label double, counts binary",
        by_bytes(),
    )
    sample = term_counts.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    counts = (
        bytes_of(sample["counts"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _NUM_FEATURES)
    )

    term_weights = _compute_idf(docs)
    vectors = _compute_tfidf(counts, term_weights)
    eigenvalues, axes = np.linalg.eigh((vectors.T @ vectors).astype(np.float64))
    axes = axes[:, eigenvalues > _EPSILON * eigenvalues[-1]][:, -rank:].astype(
        np.float32
    )
    return NeighbourModel(
        term_weights, axes, _l2_normalize(vectors @ axes), sample["label"].to_numpy()
    )


def score_documents(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 15
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` between 0 and 1 that depends only on its text.

    Text with no similar example, such as null or empty text, gets the mean training label, or 0.5 if the model has no
    examples. Duplicate rows and rows with a null id are scored like any other.
    """
    get_model = broadcast_factory(
        docs.sparkSession, NeighbourModel, *vars(model).values()
    )
    return map_batches(
        docs.select(doc_id(), doc_text()),
        lambda batch: [batch["doc_id"], get_model().scores(batch["text"], neighbours)],
        "doc_id long, score double",
        by_bytes(),
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a matrix of hashed term counts with one row per text."""
    words = Words(texts)
    hashes = words.hashes()
    offsets = lengths_to_row_ids(words.counts) * _NUM_FEATURES
    shapes = np.minimum(words.ends - words.starts, 20).astype(np.uint64) // 4
    for position in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPE_OF_BYTE[words.data[position]]
    terms = [hashes % _WORD_TERMS, mix64(shapes) % _SHAPE_TERMS + _WORD_TERMS]
    counts = sum(
        np.bincount(
            offsets + term.astype(np.int64), minlength=len(texts) * _NUM_FEATURES
        )
        for term in terms
    )
    counts = counts.reshape(-1, _NUM_FEATURES).astype(np.float32)

    # Put the row index in the high bits so that a single sort groups identical trigrams within each text.
    n_trigrams = np.maximum(words.counts - 2, 0)
    starts = concat_ranges(words.offsets[:-1], n_trigrams)
    keys = np.sort(
        lengths_to_row_ids(n_trigrams) << 40
        | (hash_ranges(hashes, starts, starts + 3) >> 24).astype(np.int64)
    )
    counts[:, -1] = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts)
    )
    counts[:, -2] = n_trigrams - counts[:, -1]
    return counts


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in by_bytes()(batches):
            doc_freqs += np.count_nonzero(count_terms(batch["text"]), axis=0)
        yield pa.record_batch({"term": np.arange(_NUM_FEATURES), "having": doc_freqs})

    doc_freqs = np.zeros(_NUM_FEATURES)
    totals = (
        map_stream(docs.select(doc_text()), count_doc_freqs, "term long, having long")
        .groupBy("term")
        .sum("having")
    )
    for term, doc_count in totals.collect():
        doc_freqs[term] = doc_count
    return (1 + np.log((1 + docs.count()) / (1 + doc_freqs))).astype(np.float32)


def _compute_tfidf(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * term_weights)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > _EPSILON)

"""Query entry points that run the corpus operators on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.llm.columns import doc_text
from visatide.llm.decontamination import find_contamination
from visatide.llm.host_rules import evaluate_documents
from visatide.llm.line_dedup import DUPLICATE_KINDS, remove_duplicate_lines
from visatide.llm.mentions import BASE_KINDS
from visatide.llm.mixing import plan_mix
from visatide.llm.near_duplicates import find_similarity_classes
from visatide.llm.neighbour_vote import fit_neighbours, score_documents
from visatide.llm.passages import remove_repeated_passages
from visatide.llm.personal_data import find_personal_data
from visatide.llm.sharding import assign_shards, rendezvous_shard
from visatide.llm.tables import read_corpus_table
from visatide.llm.token_store import audit_tokens, write_tokens
from visatide.workspace import output_folder


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics. A document is kept if it and most documents from its host pass every rule."""
    evaluated = evaluate_documents(read_corpus_table(spark, data_dir))
    return evaluated.withColumn("failed_rules", F.array_join("failed_rules", ","))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with Jaccard similarity >= 0.8 on five-word shingles and return their classes and link counts."""
    return find_similarity_classes(read_corpus_table(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in each document, including identifiers detected only from context."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(
            _format_structs(filter_spans(*BASE_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs("spans", "kind", "start", "end").alias("spans"),
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as one packed stream of token ids, then read back each document's position and checksum."""
    path = f"{output_folder(spark, output_dir, 'corpus')}/tokens"
    write_tokens(read_corpus_table(spark, data_dir), path, tokenizer_file)
    return audit_tokens(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 words across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated.withColumn(
        "removed", _format_structs("removed", "start", "end")
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within one edit per 16 characters."""
    deduplicated = remove_duplicate_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in DUPLICATE_KINDS),
        *(
            F.array_join(F.col(kind).cast("array<string>"), ",").alias(kind)
            for kind in DUPLICATE_KINDS
        ),
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights 1, 2, 3, 1, ..."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(read_corpus_table(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def rendezvous_shards(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Shard documents by id and return each one's shard, its slot, and the shard it would get if one were added."""
    text_bytes = doc_text().cast("binary")
    # Each stored record holds the text plus an 8-byte id.
    size = F.length(text_bytes).cast("long") + 8
    assignments = assign_shards(
        read_corpus_table(spark, data_dir),
        [1] * shards,
        size=size,
        text_crc32=F.crc32(text_bytes),
        law=F.lit("key"),
    )
    return assignments.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), [1] * (shards + 1))
    )


def quality_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 0.3
) -> DataFrame:
    """Score every document with the k-NN quality classifier, holding out 20% of the labels from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_neighbours(
        docs,
        labels.filter(~is_held_out).select("doc_id", F.col("quality").alias("label")),
    )
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return score_documents(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and return a count and hash of the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _format_structs(structs: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string such as ``a:b,a:b``."""
    formatted = F.transform(
        structs,
        lambda item: F.concat_ws(
            ":", *(item[field].cast("string") for field in fields)
        ),
    )
    return F.array_join(formatted, ",")

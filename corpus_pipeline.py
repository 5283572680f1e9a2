"""Pipeline that turns raw documents into packed training tokens.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. Every stage except the
last preserves its input columns. Edge cases are handled consistently: null and empty texts fail the quality rules,
every filter drops rows with a null ``doc_id``, duplicate rows count as near duplicates, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visatide.cli import main
from visatide.llm.decontamination import drop_contaminated
from visatide.llm.host_rules import drop_low_quality
from visatide.llm.mixing import mix_sources
from visatide.llm.near_duplicates import drop_near_duplicates
from visatide.llm.tables import read_corpus_table
from visatide.llm.token_store import audit_tokens, write_tokens
from visatide.sources.sinks import write_table
from visatide.workspace import clearing_steps, output_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host whose documents mostly fail."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their ``doc_id``."""
    return mix_sources(docs)


def tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Pack documents into a token store (in the shared directory by default); return their locations and checksums."""
    path = output_folder(spark, store, "token_store")
    write_tokens(docs, path)
    return audit_tokens(spark, path)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back for the next stage.

    The output directory contains one subdirectory per stage, plus the packed tokens in ``token_store``. A stage's
    intermediate tables are removed once its result is written.
    """
    output_root = output_folder(spark, output_dir, "pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        options = {"store": f"{output_root}/token_store"} if stage is tokens else {}
        with clearing_steps():
            docs = write_table(
                stage(spark, docs, sf_dir, **options), f"{output_root}/{name}"
            )
    return docs


if __name__ == "__main__":
    main(available={"run": run})

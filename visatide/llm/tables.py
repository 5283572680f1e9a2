"""Reader for the corpus and its related tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visatide.sources.tables import repartition_for_parsing


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) or ``benchmark`` (item_id, text)."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return repartition_for_parsing(df) if name == "documents" else df

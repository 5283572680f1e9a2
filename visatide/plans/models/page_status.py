"""Classify program status with a model trained on hand-labelled pages, to cross-check the keyword rules."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.markup import extract_page_text
from visatide.plans.models.fitting import fit_and_save
from visatide.workspace import settle

# Rare words are not filtered out. Feature hashing keeps the model size fixed without a vocabulary.
_NUM_HASHED_FEATURES = 1 << 16
_RIDGE_PENALTY = 1.0


def train(pages: DataFrame, model_path: str) -> PipelineModel:
    """Fit and save a binary bag-of-words logistic regression using the pages that have a ``reviewed_status``."""
    labelled_pages = settle(
        _with_words(pages.select("reviewed_status", "html").dropna())
    )
    if not (page_count := labelled_pages.count()):
        raise ValueError("There are no labelled pages to learn from")
    stages = [
        StringIndexer(inputCol="reviewed_status", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            regParam=_RIDGE_PENALTY / page_count,
            standardization=False,
            maxIter=12,
            tol=1e-3,
        ),
    ]
    return fit_and_save(Pipeline(stages=stages), labelled_pages, model_path)


def predict(model: PipelineModel | str, pages: DataFrame) -> DataFrame:
    """Replace the pages' ``html`` with ``predicted_status`` and its ``confidence``, given a model or its path."""
    indexer, *scoring_stages = (
        PipelineModel.load(model) if isinstance(model, str) else model
    ).stages
    scored = PipelineModel(scoring_stages).transform(_with_words(pages))
    return scored.select(
        *pages.drop("html").columns,
        F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int")).alias(
            "predicted_status"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _with_words(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the distinct ``words`` in its visible text."""
    words = F.regexp_extract_all(extract_page_text("html"), F.lit(r"[\p{L}\p{N}]++"), 0)
    return pages.withColumn("words", F.array_distinct(words)).drop("html")

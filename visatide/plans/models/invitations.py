"""Predict the probability that a submitted EOI is invited in the next month."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.months import month_number_to_date
from visatide.functions.text import blank_to_null
from visatide.plans.eoi.records import INVITED, SUBMITTED, parse_points
from visatide.plans.models.fitting import fit_and_save
from visatide.plans.pool.movement import monthly_steps
from visatide.workspace import settle

# English, partner and study scores are already included in points, so they are redundant as predictors.
PREDICTORS = ("points", "visa_type", "occupation_group")

_TYPICAL_POINTS, _POINTS_SCALE = 80, 25
_NUM_HASHED_FEATURES = 1 << 12
_RIDGE_PENALTY = 4.0


def examples(records: DataFrame) -> DataFrame:
    """Return one example per submitted EOI and month with a known next-month outcome, labelled by ``invited``."""
    submitted = monthly_steps(records, *PREDICTORS).filter(
        F.col("eoi_status") == SUBMITTED
    )
    is_invited = F.col("next_status").eqNullSafe(INVITED)
    return submitted.select(
        "eoi_id",
        month_number_to_date("month").alias("period"),
        is_invited.alias("invited"),
        *PREDICTORS,
    )


def train(training_data: DataFrame, model_path: str) -> PipelineModel:
    """Fit a logistic regression to ``examples`` and save it, so later months can be scored without retraining.

    Identical examples are aggregated into one weighted row, so the cost per iteration does not grow with the pool.
    L2 regularisation shrinks rare categories towards the average.
    """
    label = F.col("invited").cast("double").alias("label")
    example_counts = training_data.groupBy(*PREDICTORS, label).agg(
        F.count("*").alias("weight")
    )
    # A pseudocount of 0.5 per class keeps the odds finite when there is little or no training data.
    prior = training_data.sparkSession.sql(
        "SELECT * FROM VALUES (0D, 0.5D), (1D, 0.5D) AS prior(label, weight)"
    )
    weighted_examples = settle(
        _prepare_features(
            example_counts.unionByName(prior, allowMissingColumns=True)
        ).hint("rebalance")
    )
    total_weight = weighted_examples.select(F.sum("weight")).first()[0]

    hasher = FeatureHasher(
        inputCols=["score", "visa", "group"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_RIDGE_PENALTY / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    return fit_and_save(
        Pipeline(stages=[hasher, regression]), weighted_examples, model_path
    )


def score(model: PipelineModel | str, df: DataFrame) -> DataFrame:
    """Add the invitation ``probability`` to rows with the ``PREDICTORS`` columns, given a model or its path."""
    scored = (PipelineModel.load(model) if isinstance(model, str) else model).transform(
        _prepare_features(df)
    )
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def _prepare_features(df: DataFrame) -> DataFrame:
    """Add the input columns for the feature hasher.

    The hasher skips nulls, so unparseable points are treated as typical and missing categories as average.
    """
    return df.withColumns(
        {
            "score": (parse_points() - _TYPICAL_POINTS) / _POINTS_SCALE,
            "visa": F.lower(blank_to_null("visa_type")),
            "group": blank_to_null("occupation_group"),
        }
    )

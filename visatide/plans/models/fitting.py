"""Fit a model and save it for later runs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame


def fit_and_save(
    pipeline: Pipeline, training_data: DataFrame, model_path: str
) -> PipelineModel:
    """Fit the pipeline, overwrite the model at ``model_path``, and return the reloaded model.

    A freshly fitted classifier references the session through its training summary, and a session that has observed
    any metrics cannot be serialised for tasks. The reloaded model has no summary.
    """
    pipeline.fit(training_data).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)

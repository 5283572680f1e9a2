"""Jobs that run projections and models on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful_with_content
from visatide.plans.extracts.lines import accepted_lines, get_successful_downloads
from visatide.plans.models import (
    expected_demand,
    forecast,
    invitations,
    outlook,
    page_status,
    segments,
    withheld,
)
from visatide.sources.tables import read_documents, read_table
from visatide.workspace import output_folder, settle


def status_outlook(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Project monthly status probabilities for a submitted EOI in each occupation group."""
    return outlook.project_status_probabilities(
        read_table(spark, data_dir, "eoi_records"), months
    )


def pool_raking(spark: SparkSession, data_dir: str, sweeps: int = 20) -> DataFrame:
    """Rake historical counts by state and occupation group to the latest month's totals to detect unusual demand."""
    return expected_demand.estimate_expected_demand(
        read_table(spark, data_dir, "eoi_records"), sweeps
    )


def invitation_likelihood(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2025, 3, 1),
    saved_model: str | None = None,
) -> DataFrame:
    """Train an invitation model on earlier months, or load a saved model, and score the later months."""
    examples = settle(invitations.examples(read_table(spark, data_dir, "eoi_records")))
    model = saved_model or invitations.train(
        examples.filter(F.col("period") < score_from),
        f"{output_folder(spark, output_dir, 'models')}/invitation_model",
    )
    return invitations.score(
        model, examples.filter(F.col("period") >= score_from)
    ).drop(*invitations.PREDICTORS)


def employment_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Fit an employment trend per region and occupation group, and backtest it against the latest observations."""
    return forecast.backtest(read_table(spark, data_dir, "employment_rows"), horizon)


def status_text_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2026, 1, 1),
    saved_model: str | None = None,
) -> DataFrame:
    """Train a program status classifier on earlier labelled pages, or load a saved model, and score the later pages."""
    is_training_period = F.col("fetched_at") < F.lit(score_from).cast("timestamp_ntz")
    pages = read_documents(spark, data_dir, "program_pages").filter(
        is_successful_with_content("html")
    )
    model = saved_model or page_status.train(
        pages.filter(is_training_period),
        f"{output_folder(spark, output_dir, 'models')}/page_status_model",
    )
    return page_status.predict(
        model,
        pages.filter(~is_training_period).select("page_id", "reviewed_status", "html"),
    )


def occupation_segments(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Cluster occupations by the points distribution of their EOIs."""
    return segments.cluster_profiles(
        segments.build_points_profiles(read_table(spark, data_dir, "eoi_records")),
        count,
    )


def suppressed_count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts suppressed as ``<20`` from similar cells and adjacent months."""
    downloads = get_successful_downloads(
        read_table(spark, data_dir, "eoi_extracts"), "fetched_at"
    )
    return withheld.estimate_suppressed_counts(accepted_lines(downloads))


def withheld_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest suppressed count estimates on unsuppressed exports, by true count and against a midpoint baseline."""
    downloads = get_successful_downloads(
        read_table(spark, data_dir, "open_extracts"), "fetched_at"
    )
    return withheld.backtest(accepted_lines(downloads))

"""Report jobs for recorded dashboard replies, run against a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visatide.plans.dashboard import export_plan, replies
from visatide.sources.sinks import write_report, write_table
from visatide.sources.tables import read_table
from visatide.workspace import output_folder

DEFAULT_SITE = "https://reports.example"


def dashboard_export_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Resolve each session's selection fields, results table and download URL, and report incomplete sessions."""
    output_path = output_folder(spark, output_dir, "export-plans")
    plans = write_table(
        export_plan.build_export_plans(_read_replies(spark, data_dir), site),
        f"{output_path}/export_plans",
    )
    write_report(
        export_plan.filter_incomplete_plans(plans),
        f"{output_path}/incomplete_sessions",
        "sessions without a table or link",
    )
    return plans


def field_values_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from month text to element number from the month list replies."""
    return replies.extract_month_elements(_read_replies(spark, data_dir))


def cube_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimensions and measures of each table definition."""
    return replies.extract_cube_entries(_read_replies(spark, data_dir))


def cube_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the six exported dimensions are still at their expected positions."""
    return replies.detect_dimension_drift(_read_replies(spark, data_dir))


def cube_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify tables as exportable, empty, disabled or failed based on their size replies."""
    return replies.extract_cube_sizes(_read_replies(spark, data_dir))


def object_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten object lists into a catalog of dashboard objects."""
    return replies.build_object_catalog(_read_replies(spark, data_dir))


def match_any_keyword(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = replies.SWITCH_KEYWORDS,
) -> DataFrame:
    """Find variables whose names contain any of ``keywords``. The defaults match likely dimension toggles."""
    return replies.find_variables_by_keyword(_read_replies(spark, data_dir), keywords)


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engine_replies")

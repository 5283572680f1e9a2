"""Employment jobs that read from a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.plans.employment import figures, parts
from visatide.plans.releases.delivery import ROW_LIMIT
from visatide.sources.tables import read_table
from visatide.workspace import output_folder


def export_parts(spark: SparkSession, data_dir: str, row_limit: int = 100) -> DataFrame:
    """Plan the split of each release by state into named parts of at most ``row_limit`` rows."""
    return parts.plan_parts(_rows(spark, data_dir), row_limit)


def write_state_parts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_limit: int = ROW_LIMIT,
    as_csv: bool = False,
) -> DataFrame:
    """Write releases partitioned by state, with at most ``row_limit`` rows per file, and summarise the output."""
    path = f"{output_folder(spark, output_dir, 'state-parts')}/state_parts"
    return parts.summarise_files(
        parts.write_by_state(_rows(spark, data_dir), path, row_limit, as_csv)
    )


def nowcast_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Upsert all releases, or those from ``since`` onward, keeping the latest figure per region, group and month."""
    df = _rows(spark, data_dir)
    releases_df = df.filter(F.col("release_month") >= since) if since else df
    return figures.apply_releases(
        releases_df, output_folder(spark, output_dir, "employment-figures")
    )


def nowcast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures each release revised and the size of each revision."""
    return figures.find_revisions(_rows(spark, data_dir))


def employment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest release by state, occupation group and month, with year-over-year growth."""
    return figures.compute_yearly_growth(_rows(spark, data_dir))


def employment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly location quotients, showing the regions where each occupation group is overrepresented."""
    return figures.compute_location_quotients(_rows(spark, data_dir))


def approx_employment_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of regional employment per release and state."""
    return figures.estimate_quantiles(_rows(spark, data_dir), sorted(set(percents)))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employment_rows")

"""EOI pool reports that run on a directory of collected tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visatide.plans.pool import demand, labels, movement, sketches, standing, waiting
from visatide.plans.quotas.allocations import extract_allocations
from visatide.sources.sinks import write_table
from visatide.sources.tables import read_documents, read_table
from visatide.workspace import output_folder


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count EOIs per month and visa type, with one column per status."""
    return standing.build_status_crosstab(_read_records(spark, data_dir))


def points_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, median and max points of invited EOIs per month, visa type and occupation group."""
    return standing.compute_points_cutoffs(_read_records(spark, data_dir))


def queue_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each waiting EOI and month, count the EOIs in the same queue with more points."""
    return standing.compute_queue_positions(_read_records(spark, data_dir))


def top_occupations(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank the occupations with the most EOIs for every state and month."""
    return standing.top_occupations(_read_records(spark, data_dir), count)


def frequent_profiles(
    spark: SparkSession, data_dir: str, least_share: float = 0.001
) -> DataFrame:
    """Find the most frequent combinations of occupation, points and state."""
    return standing.find_frequent_profiles(_read_records(spark, data_dir), least_share)


def pool_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each state's pool of waiting EOIs from month to month, with entries and exits."""
    return movement.compute_pool_flows(_read_records(spark, data_dir))


def eoi_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count EOI status transitions between consecutive monthly snapshots."""
    return movement.count_status_transitions(_read_records(spark, data_dir))


def eoi_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history table of spans in which an EOI did not change."""
    spans = movement.build_history_spans(_read_records(spark, data_dir))
    return write_table(
        spans, f"{output_folder(spark, output_dir, 'eoi-history')}/eoi_history"
    )


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invitation and lodgement funnel for each monthly cohort, with the mean time to invitation."""
    return movement.build_cohort_funnel(_read_records(spark, data_dir))


def time_to_invitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative probability of invitation by visa type, points and months waited."""
    return waiting.compute_invitation_curves(_read_records(spark, data_dir))


def approx_pool_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches per occupation group and estimate yearly pool sizes from them alone."""
    path = f"{output_folder(spark, output_dir, 'pool-sketches')}/pool_sketches"
    return sketches.estimate_pool_size_by_year(
        write_table(
            sketches.build_monthly_sketches(_read_records(spark, data_dir)), path
        )
    )


def occupation_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link occupation labels across renames, code changes and merges."""
    return labels.group_linked_labels(_read_records(spark, data_dir))


def demand_vs_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare waiting EOIs with employment for each state and occupation group."""
    return demand.compare_with_employment(
        _read_records(spark, data_dir), read_table(spark, data_dir, "employment_rows")
    )


def demand_vs_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare waiting EOIs with each state's latest nomination allocations."""
    allocations = extract_allocations(read_documents(spark, data_dir, "quota_pages"))
    return demand.compare_with_allocations(_read_records(spark, data_dir), allocations)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eoi_records")

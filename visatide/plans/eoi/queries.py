"""EOI aggregation, export and load jobs that read from a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.plans.eoi import batch_export, cube, export, periods, store
from visatide.plans.eoi.records import EXPORT_DIMENSIONS, Selection
from visatide.sources.sinks import VERDICT_COLUMN, write_with_quarantine
from visatide.sources.tables import read_table
from visatide.workspace import output_folder


def eoi_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    occupation: str | None = "Data Analyst",
    point: str | None = "75",
    nominated_state: str | None = "VIC",
    visa_type: str | None = "subclass 190",
    months: Sequence[str] = (),
    run_date: date | None = None,
) -> DataFrame:
    """Count the selected EOIs by the six export dimensions and write the months as one merged CSV export."""
    selection = Selection(occupation, point, nominated_state, visa_type)
    export_dir = output_folder(spark, output_dir, "eoi-export")
    records = read_table(spark, data_dir, "eoi_records")
    return export.export_counts(
        records, selection, months, export_dir, run_date or date.today()
    ).rows


def eoi_batch_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV export per request. Use a separate output directory for each batch."""
    requests = read_table(spark, data_dir, "export_requests")
    records = read_table(spark, data_dir, "eoi_records")
    return batch_export.export_requests(
        requests, records, output_folder(spark, output_dir, "eoi-batch")
    )


def eoi_hypercube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct EOIs for every combination of the six export dimensions."""
    return cube.count_eois(
        read_table(spark, data_dir, "eoi_records"),
        EXPORT_DIMENSIONS,
        row_count=F.count("*"),
    )


def hypercube_visible_dims(
    spark: SparkSession,
    data_dir: str,
    show_occupation: bool = True,
    show_points: bool = False,
    show_state: bool = True,
) -> DataFrame:
    """Count EOIs by the dimensions enabled by the display flags, rolling up the hidden ones."""
    dimensions = cube.get_visible_dimensions(show_occupation, show_points, show_state)
    return cube.count_eois(read_table(spark, data_dir, "eoi_records"), dimensions)


def project_dimensions(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[int | str] = (0, 3, 7, 8, 10, 15),
) -> DataFrame:
    """Count EOIs over dimensions specified by index or name, skipping unknown ones."""
    return cube.count_eois(
        read_table(spark, data_dir, "eoi_records"), cube.resolve_dimensions(dimensions)
    )


def eoi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct EOIs per month for all eight grouping levels of the three optional dimensions."""
    return cube.compute_subtotals(read_table(spark, data_dir, "eoi_records"))


def field_value_lists(
    spark: SparkSession,
    data_dir: str,
    occupation: str | None = "analyst",
    point: str | None = None,
    nominated_state: str | None = None,
    visa_type: str | None = "subclass 190",
) -> DataFrame:
    """List each field's values and show which remain possible under a selection."""
    selection = Selection(occupation, point, nominated_state, visa_type)
    return cube.list_field_values(read_table(spark, data_dir, "eoi_records"), selection)


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count EOIs by the six export dimensions for the latest month."""
    return cube.count_eois(
        periods.filter_latest_month(read_table(spark, data_dir, "eoi_records")),
        EXPORT_DIMENSIONS,
    )


def available_periods(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """List the latest months available for export."""
    return periods.rank_latest_months(read_table(spark, data_dir, "eoi_records"), count)


def requested_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every requested month against the available months."""
    requests = read_table(spark, data_dir, "export_requests")
    records = read_table(spark, data_dir, "eoi_records")
    return periods.check_requested_months(requests, records)


def period_row_counts(
    spark: SparkSession,
    data_dir: str,
    occupation: str | None = "engineer",
    point: str | None = None,
    nominated_state: str | None = None,
    visa_type: str | None = "subclass 491",
) -> DataFrame:
    """Count an export's rows per month without running it, and flag the empty months it would skip."""
    selection = Selection(occupation, point, nominated_state, visa_type)
    return periods.count_export_rows(
        read_table(spark, data_dir, "eoi_records"), selection
    )


def validate_eoi_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw EOI records into a typed table and quarantine those with an invalid month or points value."""
    typed_df = store.typed_records(read_table(spark, data_dir, "eoi_records"))
    path = f"{output_folder(spark, output_dir, 'eoi-typed')}/typed_records"
    return write_with_quarantine(typed_df, path, "reject_reason").drop(
        "raw", VERDICT_COLUMN
    )


def eoi_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2026, 1, 1),
    first_load: bool = True,
) -> DataFrame:
    """Upsert the records loaded on or after ``since`` into the table of current monthly snapshots.

    If ``first_load`` is set, the table is first backfilled from the earlier records.
    """
    historical_df, incremental_df = _split_by_arrival(
        read_table(spark, data_dir, "eoi_records"), since
    )
    store_dir = output_folder(spark, output_dir, "eoi-snapshots")
    if first_load:
        store.apply_load(historical_df, store_dir, f"before-{since}")
    return store.apply_load(incremental_df, store_dir, f"from-{since}")


def write_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2026, 1, 1),
    first_load: bool = True,
) -> DataFrame:
    """Refresh the stored six-dimension counts for only the months with records loaded on or after ``since``.

    If ``first_load`` is set, the table is first backfilled from the earlier records.
    """
    records = read_table(spark, data_dir, "eoi_records")
    historical_df, incremental_df = _split_by_arrival(records, since)
    path = f"{output_folder(spark, output_dir, 'eoi-counts')}/monthly_counts"
    if first_load:
        store.refresh_monthly_counts(
            historical_df, historical_df, path, f"before-{since}"
        )
    counts_df = store.refresh_monthly_counts(
        records, incremental_df, path, f"from-{since}"
    )
    return counts_df.groupBy("as_at_month").agg(
        F.count("*").alias("cube_rows"),
        F.sum("eoi_count").alias("eoi_total"),
        F.bool_or(F.col("written_by") == f"from-{since}").alias("refreshed"),
    )


def _split_by_arrival(
    records: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)

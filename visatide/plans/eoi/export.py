"""Write the monthly EOI counts for a single selection as a merged CSV export."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visatide.functions.months import month_number
from visatide.functions.names import build_export_name, folder_label, sanitize_name
from visatide.functions.text import blank_to_null, empty_to_null
from visatide.plans.eoi.cube import count_eois
from visatide.plans.eoi.periods import month_list
from visatide.plans.eoi.records import (
    CELL_DIMENSIONS,
    EXPORT_DIMENSIONS,
    EXPORT_HEADERS,
    Selection,
    filter_valid_months,
)
from visatide.sources.sinks import observe_metrics, write_csv_with_headers
from visatide.workspace import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """The result of an export: its output path, the rows read back, and the skipped months."""

    path: str
    rows: DataFrame
    unknown_months: list[str]
    empty_months: list[str]


def export_counts(
    records: DataFrame,
    selection: Selection,
    months: Sequence[str] | None,
    output_dir: str,
    run_date: date,
) -> Export:
    """Export the selection's counts for ``months``, or for all months, newest first.

    Empty strings are normalized to null because CSV readers do not distinguish the two. The export directory is named
    by month, occupation and run date, and its files use the dashboard's headers. The parent directory is keyed by a
    hash of the selection and months, so a rerun overwrites only its own export.
    """
    spark = records.sparkSession
    requested_months = list(dict.fromkeys(months or ()))
    filtered_df = filter_valid_months(
        records.filter(F.col("as_at_month").isin(requested_months))
        if requested_months
        else records
    )
    normalized_columns = {name: empty_to_null(name) for name in CELL_DIMENSIONS}
    counts_df = count_eois(
        filtered_df.filter(selection.condition()).withColumns(normalized_columns),
        EXPORT_DIMENSIONS,
    )
    sorted_df, get_metric = observe_metrics(
        counts_df.orderBy(month_number("as_at_month").desc(), *CELL_DIMENSIONS),
        months=F.collect_set("as_at_month"),
    )
    path = f"{output_dir}/{_build_folder_name(spark, requested_months, selection, run_date)}"
    headers = dict(zip(counts_df.columns, EXPORT_HEADERS, strict=True))
    written_df, available_months = run_concurrently(
        spark,
        lambda: write_csv_with_headers(sorted_df, path, headers),
        lambda: month_list(filtered_df),
    )

    exported_months = set(get_metric("months") or ())
    unknown_months = [
        month for month in requested_months if month not in available_months
    ]
    empty_months = [month for month in available_months if month not in exported_months]
    if unknown_months:
        log.warning("Skipped months that do not exist: %s", unknown_months)
    if empty_months:
        log.info("Skipped months without selected rows: %s", empty_months)
    log.info("Exported %d months to %s", len(exported_months), path)
    return Export(path, written_df, unknown_months, empty_months)


def _build_folder_name(
    spark: SparkSession, months: list[str], selection: Selection, run_date: date
) -> str:
    def to_label(text: str | None):
        return folder_label(sanitize_name(blank_to_null(F.lit(text).cast("string"))))

    name = build_export_name(
        to_label(months[0] if len(months) == 1 else None),
        to_label(selection.occupation),
        F.lit(run_date),
    )
    digest = hashlib.sha256(
        json.dumps([selection.terms(), sorted(months)]).encode()
    ).hexdigest()[:16]
    return f"selection-{digest}/{spark.sql('VALUES (1)').select(name).first()[0]}"

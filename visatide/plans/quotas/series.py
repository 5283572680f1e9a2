"""Build a typed time series of national visa quotas from tables with varying layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import index_of
from visatide.functions.text import parse_formatted_int, scrub
from visatide.operators.latest import get_latest_per_key
from visatide.plans.quotas.allocations import FETCH_ORDER
from visatide.plans.quotas.tables import PAGE_COLUMNS, STREAM_COLUMN, national_tables
from visatide.sources.sinks import write_report
from visatide.workspace import settle

CATEGORY_COLUMN = "Visa Category"

_PROGRAM_YEAR_PATTERN = r"(?s)\A.*?\b(\d{4}) ?[\p{Pd}/] ?(?:\d\d)?(\d\d)\b.*"
_FOOTNOTE_MARK_PATTERN = r"[*\x{2020}\x{2021}]+\z"
_TOTAL_LABEL_PATTERN = r"(?i)\btotal\b|\Aall streams\z"


def build_quota_series(pages: DataFrame, output_dir: str) -> DataFrame:
    """Return the latest valid quota per program year, stream and category, with its historical min and max.

    Years are parsed from column headers regardless of separator style or position, so tables without headers
    are skipped. A footnote marker flags a quota as provisional; non-numeric values such as ``TBC`` are ignored.
    Pages with no quota values are reported in ``unused_pages`` with the reason.
    """
    tables = settle(
        national_tables(pages, clean=scrub).withColumn(
            "years", F.transform("names", _parse_program_year)
        )
    )
    quotas = _unpivot_quota_tables(tables)
    reason = F.when(F.exists("years", F.isnotnull), "no_figures").otherwise(
        "no_year_columns"
    )
    skip_reasons = tables.select(
        *PAGE_COLUMNS, F.coalesce("failure", reason).alias("reason")
    )
    used_page_ids = quotas.select("page_id").distinct()
    write_report(
        skip_reasons.join(used_page_ids, "page_id", "left_anti"),
        f"{output_dir}/unused_pages",
        "pages without a figure",
    )
    return get_latest_per_key(
        quotas,
        ["program_year", "visa_stream", "visa_category", "is_total"],
        FETCH_ORDER,
        first_seen_at=F.min("fetched_at"),
        min_places=F.min("places"),
        max_places=F.max("places"),
        times_stated=F.count("*"),
    )


def _parse_program_year(title: Column) -> Column:
    return F.when(
        title.rlike(_PROGRAM_YEAR_PATTERN),
        F.regexp_replace(title, _PROGRAM_YEAR_PATTERN, "$1-$2"),
    )


def _unpivot_quota_tables(tables: DataFrame) -> DataFrame:
    def get_label(column_name: str) -> Column:
        return F.regexp_replace(
            F.get("row", index_of("names", column_name)), r"\s+", " "
        )

    return (
        tables.withColumn("row", F.explode("body"))
        .withColumns(
            {
                "visa_stream": get_label(STREAM_COLUMN),
                "visa_category": get_label(CATEGORY_COLUMN),
            }
        )
        .select("*", F.posexplode("years").alias("col_idx", "program_year"))
        .filter(F.isnotnull("program_year"))
        .withColumn("value", F.get("row", "col_idx"))
        .select(
            "program_year",
            "visa_stream",
            "visa_category",
            F.coalesce("visa_category", "visa_stream", F.lit(""))
            .rlike(_TOTAL_LABEL_PATTERN)
            .alias("is_total"),
            parse_formatted_int(
                F.regexp_replace("value", _FOOTNOTE_MARK_PATTERN, "")
            ).alias("places"),
            F.col("value").rlike(_FOOTNOTE_MARK_PATTERN).alias("is_provisional"),
            "page_id",
            "fetched_at",
        )
        .filter(F.isnotnull("places"))
    )

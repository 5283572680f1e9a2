"""Build URLs and file names for downloads and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.names import build_export_name
from visatide.functions.text import is_non_empty
from visatide.operators.joins import salt_by_id, with_group_totals

# Path prefix for anonymous dashboard sessions. The dashboard's links sometimes omit it.
PROXY_PATH = "/anonap"

_CSV_SUFFIX_PATTERN = r"(?i)\.csv\z"


def resolve_download_links(extracts: DataFrame, site: str) -> DataFrame:
    """Resolve each relative download link to an absolute URL and derive its file and workbook names."""
    links = (
        extracts.filter(is_non_empty("download_uri"))
        .select("extract_id", "download_uri")
        .distinct()
    )
    prefix = F.when(F.col("download_uri").startswith(f"{PROXY_PATH}/"), site).otherwise(
        site + PROXY_PATH
    )
    is_csv = F.col("file_name").rlike(_CSV_SUFFIX_PATTERN)
    workbook_name = F.when(
        is_csv, F.regexp_replace("file_name", _CSV_SUFFIX_PATTERN, ".xlsx")
    )
    return (
        links.select(
            "extract_id", F.concat(prefix, "download_uri").alias("download_url")
        )
        .withColumn(
            "file_name",
            F.substring_index(F.substring_index("download_url", "?", 1), "/", -1),
        )
        .withColumn("workbook_name", workbook_name)
    )


def export_file_names(extracts: DataFrame) -> DataFrame:
    """Build each export's file name and count the exports that share it and would overwrite each other."""
    exports = extracts.groupBy("export_id").agg(
        F.min(F.struct("fetched_at", "extract_id", "occupation")).alias("first"),
        F.when(
            F.min("as_at_month") == F.max("as_at_month"), F.min("as_at_month")
        ).alias("only_month"),
    )
    file_name = build_export_name(
        F.col("only_month"), F.col("first.occupation"), F.col("first.fetched_at")
    )
    export_names = exports.select("export_id", file_name.alias("file_name"))
    return with_group_totals(
        export_names,
        ["file_name"],
        salt_by_id("export_id"),
        exports_with_name=F.count("*"),
    )

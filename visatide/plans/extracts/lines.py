"""Parse downloaded CSV payloads into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import evaluate_once, index_of
from visatide.functions.delimited import split_record
from visatide.functions.fetches import is_successful
from visatide.functions.months import is_month
from visatide.functions.text import (
    strip_trailing_newline,
    empty_to_null,
    parse_formatted_int,
)
from visatide.plans.eoi.records import EXPORT_DIMENSIONS, EXPORT_HEADERS

# The dashboard replaces counts from 1 to 19 with this marker.
SUPPRESSED_MARKER = "<20"
LEAST_WITHHELD, GREATEST_WITHHELD = 1, 19

LINE_COLUMNS = ("extract_id", "line_no", *EXPORT_DIMENSIONS, "eoi_count", "suppressed")
DOWNLOAD_ORDER = ("fetched_at", "extract_id")
LINES_PER_BLOCK = 4096

_BYTE_ORDER_MARK = "\ufeff"


def get_successful_downloads(
    extracts: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Select ``extract_id``, ``passthrough_columns`` and ``payload`` from successful downloads, keeping duplicates."""
    return extracts.filter(is_successful()).select(
        "extract_id", *passthrough_columns, "payload"
    )


def parse_and_validate_lines(downloads: DataFrame) -> DataFrame:
    """Parse each ``extract_id`` once into ``LINE_COLUMNS``, keeping the downloads' other columns.

    An invalid line gets a ``reject_reason`` and keeps its ``raw`` text. A payload without the expected header is
    rejected entirely, as a single row with a null ``line_no``.
    """
    passthrough_columns = [name for name in downloads.columns if name != "payload"]
    lines = _explode_payload_lines(downloads, passthrough_columns).withColumn(
        "fields", evaluate_once(split_record(F.col("raw")))
    )
    field_names = [*EXPORT_DIMENSIONS, "count_text"]
    parsed = lines.withColumns(
        {
            name: F.get("fields", F.get("positions", i))
            for i, name in enumerate(field_names)
        }
    )
    reject_reason = (
        F.when(
            F.isnull("positions"),
            F.when(F.col("raw") != "", "bad_header").otherwise("empty_payload"),
        )
        .when(F.col("raw") == "", "blank_line")
        .when(F.isnull("fields"), "unclosed_quote")
        .when(F.array_size("fields") != len(EXPORT_HEADERS), "wrong_field_count")
        .when(~is_month("as_at_month"), "bad_month")
    )
    return parsed.withColumn("reject_reason", reject_reason).select(
        *passthrough_columns,
        "line_no",
        *(empty_to_null(name).alias(name) for name in EXPORT_DIMENSIONS),
        parse_formatted_int("count_text").alias("eoi_count"),
        F.col("count_text").eqNullSafe(SUPPRESSED_MARKER).alias("suppressed"),
        "reject_reason",
        F.when(F.isnotnull("reject_reason"), F.col("raw")).alias("raw"),
    )


def accepted_lines(downloads: DataFrame) -> DataFrame:
    """Return the lines from ``parse_and_validate_lines`` that passed validation."""
    return (
        parse_and_validate_lines(downloads)
        .filter(F.isnull("reject_reason"))
        .drop("reject_reason", "raw")
    )


def _split_into_blocks(
    downloads: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Split each payload's data lines into numbered blocks, with the column ``positions`` from its header.

    If the header is invalid, ``positions`` is null and the entire payload becomes a single block.
    """
    with_lf = F.replace("payload", F.lit("\r\n"), F.lit("\n"))
    text = F.substr(
        with_lf, F.col("payload").startswith(_BYTE_ORDER_MARK).cast("int") + 1
    )
    header = split_record(F.substring_index("text", "\n", 1))
    has_valid_header = F.sort_array("header") == F.lit(sorted(EXPORT_HEADERS))
    positions = F.when(
        has_valid_header,
        F.transform(F.lit(list(EXPORT_HEADERS)), lambda name: index_of("header", name)),
    )
    # Every block starts after a newline, which excludes the header.
    block_pattern = rf"\n([^\n]*(?:\n[^\n]*){{0,{LINES_PER_BLOCK - 1}}}+)"
    blocks = F.when(
        has_valid_header,
        F.regexp_extract_all(strip_trailing_newline("text"), F.lit(block_pattern)),
    ).otherwise(F.array("payload"))
    return (
        downloads.withColumn("text", text)
        .withColumn("header", evaluate_once(header))
        .withColumn("positions", positions)
        .select(
            *passthrough_columns,
            "positions",
            F.posexplode(blocks).alias("block_no", "block"),
        )
    )


def _explode_payload_lines(
    downloads: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Explode payloads into ``raw`` lines. The deduplication shuffle also spreads large extracts across partitions."""
    has_valid_header = F.isnotnull("positions")
    lines = F.when(has_valid_header, F.split("block", "\n")).otherwise(F.array("block"))
    line_no = F.when(
        has_valid_header, F.col("block_no") * LINES_PER_BLOCK + F.col("pos") + 2
    )
    return (
        _split_into_blocks(downloads, passthrough_columns)
        .dropDuplicates(["extract_id", "block_no"])
        .select("*", F.posexplode(lines).alias("pos", "raw"))
        .select(*passthrough_columns, "positions", line_no.alias("line_no"), "raw")
    )

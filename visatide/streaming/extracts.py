"""Incrementally ingest monthly CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visatide.functions.fetches import is_successful
from visatide.functions.months import month_to_folder
from visatide.plans.extracts.lines import parse_and_validate_lines
from visatide.sources.sinks import (
    VERDICT_COLUMN,
    gathered,
    read_stored,
    with_verdict,
    write_table,
)
from visatide.streaming.runner import drain, read_landed
from visatide.workspace import settle

_STORED_COLUMNS = """
    extract_id long, line_no int, as_at_month string, visa_type string, occupation string, eoi_status string,
    points string, nominated_state string, eoi_count long, suppressed boolean, reject_reason string, raw string,
    verdict string, month string, batch long"""


def ingest_extracts(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Append the lines of new extracts to the ``lines`` table and return it, including quarantined rows.

    Each batch writes its own partition within each month, so it is idempotent and leaves earlier lines unchanged.
    Redelivered extracts are deduplicated against a ledger of the extract IDs from earlier batches.
    """
    stream = (
        read_landed(spark, landing_dir, "eoi_extracts")
        .filter(is_successful())
        .select("extract_id", "payload")
    )
    path = f"{store_dir}/lines"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        extracts = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        ledger = write_table(
            extracts.drop("payload"),
            f"{store_dir}/ledger",
            ["batch"],
            keep_other_folders=True,
        )
        # Find duplicates using only the IDs, to avoid joining the payloads against the full ledger.
        incoming_ids = (
            ledger.filter(F.col("batch") == batch_id).select("extract_id").distinct()
        )
        duplicate_ids = settle(
            incoming_ids.join(
                ledger.filter(F.col("batch") < batch_id), "extract_id", "left_semi"
            )
        )
        lines = with_verdict(
            parse_and_validate_lines(
                extracts.join(duplicate_ids, "extract_id", "left_anti")
            ),
            "reject_reason",
        )
        month = F.when(
            F.isnull("reject_reason"), month_to_folder("as_at_month")
        ).otherwise("none")
        by_month = gathered(lines.withColumn("month", month), "month")
        write_table(
            by_month, path, [VERDICT_COLUMN, "month", "batch"], keep_other_folders=True
        )

    drain(stream, store_dir, process_batch)
    return read_stored(spark, path, StructType.fromDDL(_STORED_COLUMNS))

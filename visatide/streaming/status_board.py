"""Maintain a status board table with the latest status of each program."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful_with_content
from visatide.operators.latest import get_latest_per_key
from visatide.plans.programs.rules import FETCH_ORDER, classify_pages
from visatide.sources.versioned import VersionedTable
from visatide.streaming.runner import drain, read_landed


def update_board(
    programs: DataFrame, rules: DataFrame, landing_dir: str, store_dir: str
) -> DataFrame:
    """Update and return the status board, with one row per program.

    Only the latest page per state in a batch can change the board, so only that page is classified. A program's
    default status has a null fetch time, so any fetched page takes precedence over it.
    """
    spark = programs.sparkSession
    stream = read_landed(spark, landing_dir, "program_pages").filter(
        is_successful_with_content("html")
    )
    board = VersionedTable(spark, f"{store_dir}/board")
    defaults = programs.select("state", F.col("default_status").alias("status"))

    def get_latest_per_state(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["state"], FETCH_ORDER)

    def process_batch(batch: DataFrame, _: int) -> None:
        classified = classify_pages(
            get_latest_per_state(batch), programs, rules
        ).select("state", "page_id", "fetched_at", "status")
        board.merge(
            classified.unionByName(defaults, allowMissingColumns=True),
            get_latest_per_state,
        )

    drain(
        stream.select("state", *FETCH_ORDER, "http_status", "html"),
        store_dir,
        process_batch,
    )
    return board.read()

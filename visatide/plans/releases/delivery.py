"""Export release archive members as CSV files that can be opened in a spreadsheet.

Headers and records are copied verbatim, so all source columns are preserved, including unknown ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.functions.arrays import index_of
from visatide.functions.delimited import split_record
from visatide.functions.names import folder_label, sanitize_path
from visatide.plans.releases.records import normalize_missing_value, repartition_blocks
from visatide.sources.named_files import write_files

# Maximum rows per file, so that it can still be opened in a spreadsheet.
ROW_LIMIT = 1_000_000

_MEMBER_KEYS = ("feed_id", "release", "archive_id", "member", "header")


def assign_file_chunks(blocks: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Split readable ``extract_record_blocks`` output into chunks of ``records``, one per block and output file.

    A member over ``row_limit`` with a ``state_name`` column is split by state, and states over the limit into parts.
    Other members become one file each, regardless of size. Split records with no state get a null ``file_name``.
    """
    if row_limit < 1:
        raise ValueError("The row limit must be positive")
    state_idx = F.when(
        F.col("record_count") > row_limit,
        index_of(split_record(F.col("header")), "state_name"),
    )
    valid_blocks = blocks.filter(F.isnull("problem")).withColumn("state_idx", state_idx)
    unsplit_chunks = valid_blocks.filter(F.isnull("state_idx")).select(
        *_MEMBER_KEYS,
        F.lit(1).cast("long").alias("part_no"),
        _build_file_name().alias("file_name"),
        F.expr("if(record_count > 0, records_before + 1, NULL)").alias(
            "first_record_no"
        ),
        F.expr("if(record_count > 0, records_before + size(records), NULL)").alias(
            "last_record_no"
        ),
        "records",
    )
    return _split_by_state(
        valid_blocks.filter(F.isnotnull("state_idx")), row_limit
    ).unionByName(unsplit_chunks, allowMissingColumns=True)


def write_file_chunks(chunks: DataFrame, folder: str) -> None:
    """Write each file as its header followed by its records in order."""
    headers = chunks.select(
        _path(), F.concat("header", F.lit("\n")), F.lit(0)
    ).distinct()
    lines = F.array_join(F.array_append("records", ""), "\n")
    text_chunks = headers.union(
        chunks.filter("size(records) > 0").select(_path(), lines, "first_record_no")
    )
    write_files(
        text_chunks.toDF("path", "text", "order"), folder, "path", "text", "order"
    )


def build_file_manifest(chunks: DataFrame) -> DataFrame:
    """Return one row of metadata per file, with ``path`` relative to the ``write_file_chunks`` output folder."""
    column_names = split_record(F.col("header")).alias("column_names")
    file_keys = (
        "feed_id",
        "archive_id",
        "member",
        "state_name",
        "part_no",
        "file_name",
    )
    return chunks.groupBy(
        *file_keys, column_names, sanitize_path(_path()).alias("path")
    ).agg(
        F.sum(F.size("records")).alias("row_count"),
        F.min("first_record_no").alias("first_record_no"),
        F.max("last_record_no").alias("last_record_no"),
    )


def _split_by_state(blocks: DataFrame, row_limit: int) -> DataFrame:
    """Split blocks by state and part. Offsets come from per-block counts, so no task numbers all of a state's rows."""
    state_keys = ("archive_id", "member", "state_name")
    block_keys = ("archive_id", "member", "records_before")
    state_chunks = (
        repartition_blocks(blocks)
        .select(
            *_MEMBER_KEYS,
            "records_before",
            "state_idx",
            F.posexplode("records").alias("pos", "record"),
        )
        .withColumn(
            "state_name",
            F.coalesce(
                normalize_missing_value(
                    F.get(split_record(F.col("record")), "state_idx")
                ),
                F.lit(""),
            ),
        )
        .groupBy(*_MEMBER_KEYS, "records_before", "state_name")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(records_before + pos + 1 AS number, record))) AS numbered"
            )
        )
    )
    state_window = Window.partitionBy(*state_keys)
    offsets = state_chunks.select(
        *block_keys, "state_name", F.size("numbered").alias("size")
    ).withColumns(
        {
            "before": F.sum("size").over(state_window.orderBy("records_before"))
            - F.col("size"),
            "total": F.sum("size").over(state_window),
        }
    )

    part_numbers = F.expr(
        f"sequence(before div {row_limit} + 1, (before + size - 1) div {row_limit} + 1)"
    )
    slice_start = F.greatest(
        (F.col("part_no") - 1) * row_limit - F.col("before"), F.lit(0)
    ).cast("int")
    slice_end = F.least(
        F.col("part_no") * row_limit - F.col("before"), F.col("size")
    ).cast("int")
    part_label = F.when(F.col("total") > row_limit, F.concat(F.lit("part"), "part_no"))
    file_name = F.when(
        F.col("state_name") != "",
        _build_file_name(F.translate("state_name", "/\\", "--"), part_label),
    )
    return (
        state_chunks.join(offsets, [*block_keys, "state_name"])
        .withColumn("part_no", F.explode(part_numbers))
        .withColumn(
            "numbered", F.slice("numbered", slice_start + 1, slice_end - slice_start)
        )
        .select(
            *_MEMBER_KEYS,
            F.nullif("state_name", F.lit("")).alias("state_name"),
            "part_no",
            file_name.alias("file_name"),
            F.array_min("numbered.number").alias("first_record_no"),
            F.array_max("numbered.number").alias("last_record_no"),
            F.col("numbered.record").alias("records"),
        )
    )


def _build_file_name(*suffixes: Column) -> Column:
    return F.concat(
        F.concat_ws("_", F.regexp_replace("member", r"(?i)\.csv\z", ""), *suffixes),
        F.lit(".csv"),
    )


def _path() -> Column:
    """Build the output path, using a folder per member and state to avoid file name collisions."""
    partition_cols = {
        "feed": "feed_id",
        "archive": "archive_id",
        "member": "member",
        "state": "state_name",
    }
    folders = (
        F.concat(F.lit(f"{key}="), folder_label(F.col(name).cast("string")))
        for key, name in partition_cols.items()
    )
    return F.concat_ws("/", *folders, "file_name")

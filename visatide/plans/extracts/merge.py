"""Concatenate each export's monthly downloads under a single header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.text import strip_trailing_newline, is_non_empty
from visatide.operators.ordered import OrderedGroups
from visatide.plans.extracts.lines import DOWNLOAD_ORDER, get_successful_downloads
from visatide.sources.files import Folder
from visatide.sources.named_files import list_entries, write_files
from visatide.sources.sinks import write_texts
from visatide.workspace import settle

# A download is never split across files: the offset of its first line determines its file.
LINES_PER_FILE = 1 << 20

# The placeholder that Spark's readers and writers use for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compute_download_offsets(extracts: DataFrame) -> DataFrame:
    """Return each download's ``text`` and its line offset (``lines_before``) in the merged export.

    Only the first download keeps its header. Offsets are computed from line counts alone, so no single task has
    to hold an export's full text. The result is materialised to avoid recomputing the offsets.
    """
    downloads = get_successful_downloads(
        extracts.filter(is_non_empty("payload")), "export_id", "fetched_at"
    )
    texts = _with_normalised_text(downloads).drop("payload")
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    sizes = settle(
        texts.select(
            "export_id", *DOWNLOAD_ORDER, newline_count.alias("data_lines")
        ).distinct()
    )
    with_offsets = (
        texts.select("extract_id", "text")
        .dropDuplicates(["extract_id"])
        .join(_compute_line_offsets(sizes), "extract_id")
    )
    without_header = F.substr("text", F.instr("text", "\n") + 1)
    text = F.when(F.col("lines_before") == 0, F.col("text")).otherwise(without_header)
    return settle(
        with_offsets.select(
            "export_id", "extract_id", "lines_before", text.alias("text")
        )
    )


def number_merged_lines(downloads_with_offsets: DataFrame) -> DataFrame:
    """Number the lines of each merged export from 1."""
    lines = downloads_with_offsets.select(
        "*", F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    return lines.select(
        "export_id",
        F.expr("lines_before + pos + 1").alias("line_no"),
        "extract_id",
        "line",
    )


def write_merged(downloads_with_offsets: DataFrame, path: str) -> None:
    """Write text files partitioned by export, overwriting each export's previous output.

    A large export is split into several files, ordered by name. Most exports are small, and Spark's writer takes
    far longer to open and commit a file than to write its data. Tasks therefore write the files directly, with
    deterministic names. Spark's writer is only used to overwrite partitions that contain stale files.
    """
    partition_dir = F.concat(
        F.lit("export_id="),
        F.coalesce(F.col("export_id").cast("string"), F.lit(_NULL_PARTITION)),
    )
    file_name = F.format_string(
        "part-%012d.txt", F.expr(f"lines_before div {LINES_PER_FILE}")
    )
    chunks = downloads_with_offsets.withColumns(
        {"folder": partition_dir, "name": file_name}
    )
    output = Folder(downloads_with_offsets.sparkSession, path)
    if output.exists():
        stale_files = settle(
            list_entries(chunks, path, "folder").join(
                chunks, ["folder", "name"], "left_anti"
            )
        )
        if not stale_files.isEmpty():
            overwrite_chunks = chunks.join(stale_files, "folder", "left_semi")
            write_texts(
                overwrite_chunks.orderBy("export_id", "lines_before"),
                path,
                "export_id",
                "text",
            )
            chunks = chunks.join(stale_files, "folder", "left_anti")
    output.create()
    write_files(
        chunks,
        path,
        F.concat_ws("/", "folder", "name"),
        F.concat("text", F.lit("\n")),
        "lines_before",
    )


def _with_normalised_text(downloads: DataFrame) -> DataFrame:
    """Add the payload as ``text``, with line endings normalised to LF and the trailing newline removed."""
    with_lf = F.replace(
        F.replace("payload", F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return downloads.withColumn("text", with_lf).withColumn(
        "text", strip_trailing_newline("text")
    )


def _compute_line_offsets(sizes: DataFrame) -> DataFrame:
    """Compute line offsets for the downloads that add at least one line to their export."""
    return (
        OrderedGroups.by_sorting(sizes, ["export_id"], DOWNLOAD_ORDER)
        .with_sum_before("data_before", F.col("data_lines"))
        .filter("data_before IS NULL OR data_lines > 0")
        .select(
            "export_id",
            "extract_id",
            F.expr("coalesce(data_before + 1, 0)").alias("lines_before"),
        )
    )

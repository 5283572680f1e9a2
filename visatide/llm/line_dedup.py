"""Corpus-wide line deduplication, by exact match and by edit distance."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.functions.arrays import tabulate
from visatide.llm.batches import map_stream
from visatide.llm.columns import WORD, select_docs_with_id
from visatide.llm.joins import skew_join_with_counts, left_join_by_id
from visatide.llm.segment_join import IndexedBlock
from visatide.llm.segments import EditTolerance
from visatide.operators.joins import split_by_bitmap_filter
from visatide.sources.arrow_paths import resolve_filesystem
from visatide.workspace import materialize_and_clean_up, settle, settle_compactly

DUPLICATE_KINDS = ("exact_lines", "near_lines")

# Each task holds one indexed block and one batch of a probe block in memory.
_LINES_PER_BLOCK = 1 << 19
_CHARS_PER_BLOCK = 1 << 26
_CHARS_PER_BATCH = 1 << 23
_BLOCKS_PER_TILE = 8

_LINE_KEY = ["doc_id", "line_no"]


def remove_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove every line that duplicates an earlier one, ordered by ``doc_id`` and line number.

    Returns each row's ``doc_id``, ``n_lines``, the zero-based line numbers in ``exact_lines`` (exact duplicates) and
    ``near_lines`` (inexact matches within ``tolerance``), and the remaining ``text``. Lines are split on ``\\n``.

    Lines with no words are always kept, and null text becomes an empty string. Duplicate input rows are not
    deduplicated against each other, and rows with a null id are dropped.
    """
    texts = select_docs_with_id(docs)
    annotated = left_join_by_id(
        texts, materialize_and_clean_up(_find_duplicate_lines, texts, tolerance)
    )

    def build_deduplicated_text(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            tabulate(F.size(lines), lambda line_no: line_no), F.concat(*DUPLICATE_KINDS)
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
        )

    return annotated.withColumn("lines", F.split("text", "\n")).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        *(
            F.coalesce(name, F.array().cast("array<int>")).alias(name)
            for name in DUPLICATE_KINDS
        ),
        F.coalesce(
            F.when(
                F.isnotnull(DUPLICATE_KINDS[0]), build_deduplicated_text(F.col("lines"))
            ),
            "text",
        ).alias("text"),
    )


def _find_duplicate_lines(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Fast path: most lines start with a word, which a string comparison detects without decoding them.
    lines = lines.filter((F.col("line") >= "!") | F.col("line").rlike(WORD))
    lines = lines.withColumns(
        {"line_hash": F.xxhash64("line"), "length": F.length("line")}
    )
    fingerprints = settle(
        lines.select(
            "line_hash",
            F.xxhash64(F.lit(1), "line").alias("check"),
            "length",
            *_LINE_KEY,
        )
    )
    duplicate_hashes = settle_compactly(
        fingerprints.groupBy("line_hash", "length").count().filter("count > 1")
    )

    exact_duplicates = _find_exact_duplicates(
        split_by_bitmap_filter(fingerprints, duplicate_hashes, "line_hash")[0]
    ).toDF("doc_id", "exact_lines")
    near_duplicates = _find_near_duplicates(
        lines, fingerprints, duplicate_hashes, tolerance
    ).toDF("doc_id", "near_lines")
    by_document = exact_duplicates.unionByName(
        near_duplicates, allowMissingColumns=True
    ).groupBy("doc_id")
    return by_document.agg(
        *(F.sort_array(F.collect_set(kind)).alias(kind) for kind in DUPLICATE_KINDS)
    )


def _find_exact_duplicates(candidates: DataFrame) -> DataFrame:
    """Find exact duplicates by comparing two 64-bit hashes, among lines prefiltered on a repeated first hash."""
    position = F.struct(*_LINE_KEY)
    hash_cols = ["line_hash", "check"]
    first_occurrences = candidates.groupBy(*hash_cols).agg(
        F.count("*").alias("n"), F.min(position).alias("first")
    )
    occurrences = skew_join_with_counts(
        candidates,
        settle_compactly(first_occurrences.filter("n > 1")),
        hash_cols,
        _LINE_KEY,
    )
    return occurrences.filter(position != F.col("first")).select(*_LINE_KEY)


def _find_near_duplicates(
    lines: DataFrame,
    fingerprints: DataFrame,
    duplicate_hashes: DataFrame,
    tolerance: EditTolerance,
) -> DataFrame:
    """Find near duplicates among first occurrences, which are shuffled and written once in blocks of similar length.

    Each task indexes one block and reads blocks of compatible length from shared storage, so disk usage and shuffle
    size are linear in the text size. A line probes every compatible block, and their number grows with the corpus.
    """
    duplicate_candidates, unique_lines = split_by_bitmap_filter(
        lines, duplicate_hashes, "line_hash"
    )
    first_occurrences = duplicate_candidates.groupBy("line", "length").agg(
        F.min(F.struct(*_LINE_KEY)).alias("at")
    )
    distinct_lines = first_occurrences.select("line", "length", "at.*").union(
        unique_lines.select("line", "length", *_LINE_KEY)
    )

    hash_fraction = F.pmod(F.xxhash64(*_LINE_KEY), F.lit(1 << 30)) / (1 << 30)
    block_id = F.concat_ws(
        "_",
        F.lit("band"),
        "band",
        F.floor(F.col("before") + hash_fraction * F.col("share")),
    )
    lines_with_shares = distinct_lines.join(
        F.broadcast(
            settle_compactly(
                _compute_block_shares(fingerprints, duplicate_hashes, tolerance)
            )
        ),
        "length",
    )
    partitioned = lines_with_shares.select(
        block_id.alias("block"), *_LINE_KEY, "length", "line"
    ).repartition("block")
    stored_lines = settle(partitioned, "block", compression="zstd")

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                yield from _search_tile(tile["file"], tile["others"], tolerance)

    tiles = settle_compactly(_plan_tiles(stored_lines, tolerance))
    return map_stream(
        tiles.repartition(max(tiles.count(), 1)),
        search_tiles,
        "doc_id long, line_no int",
    )


def _length_band(length: str, tolerance: EditTolerance) -> Column:
    """Bucket line lengths into bands wide enough that matches only occur within the same or adjacent bands."""
    return F.floor(F.log(1 + 2 / tolerance.chars_per_edit, length))


def _compute_block_shares(
    fingerprints: DataFrame, duplicate_hashes: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Compute each line length's size (``share``) and cumulative offset in its band (``before``), in blocks.

    Lengths too short to allow an edit are skipped. A text of ``n`` characters has at most ``sqrt(2 n)`` distinct
    line lengths.
    """
    count_deltas = fingerprints.selectExpr("length", "1 AS n").union(
        duplicate_hashes.selectExpr("length", "1 - count")
    )
    eligible_deltas = count_deltas.filter(F.col("length") >= tolerance.chars_per_edit)
    share = F.sum("n") * F.greatest(
        F.lit(1 / _LINES_PER_BLOCK), F.col("length") / _CHARS_PER_BLOCK
    )
    shares = (
        eligible_deltas.groupBy("length")
        .agg(share.alias("share"))
        .withColumn("band", _length_band("length", tolerance))
    )
    cumulative_share = F.sum("share").over(Window.partitionBy("band").orderBy("length"))
    return shares.withColumn("before", cumulative_share - F.col("share"))


def _plan_tiles(stored_lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Pair each block ``file`` with small groups of length-compatible blocks (``others``), including itself."""
    by_file = stored_lines.select(F.input_file_name().alias("file"), "length").groupBy(
        "file"
    )
    blocks = by_file.agg(
        F.min("length").alias("shortest"), F.max("length").alias("longest")
    )
    band = _length_band("shortest", tolerance)
    probe_blocks = blocks.select(
        F.struct("*").alias("other"),
        F.explode(F.sequence(band - 1, band + 1)).alias("band"),
    )
    shorter_length = F.least("longest", "other.longest")
    longer_length = F.greatest("shortest", "other.shortest")
    pairs = blocks.withColumn("band", band).join(probe_blocks, "band")
    candidate_pairs = pairs.filter(
        longer_length - shorter_length <= shorter_length / tolerance.chars_per_edit
    )
    tile_id = F.ceil(
        F.row_number().over(Window.partitionBy("file").orderBy("other"))
        / _BLOCKS_PER_TILE
    )
    return (
        candidate_pairs.withColumn("tile", tile_id)
        .groupBy("file", "tile")
        .agg(F.collect_list("other").alias("others"))
    )


def _search_tile(
    file: str, probe_blocks: list[dict], tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    """Yield the keys of the lines in ``probe_blocks`` that match an earlier line in ``file``."""
    indexed_rows = pa.concat_batches(list(_read_block(file, 2 * _LINES_PER_BLOCK)))
    indexed_rows = indexed_rows.sort_by([(name, "ascending") for name in _LINE_KEY])
    index = IndexedBlock(indexed_rows, tolerance)
    lengths = indexed_rows["length"].to_numpy()
    min_length = lengths.min()
    max_length = (lengths + tolerance.edits(lengths)).max()

    def filter_by_length(batch: pa.RecordBatch) -> pa.RecordBatch:
        length = batch["length"].to_numpy()
        return batch.filter(
            (length + tolerance.edits(length) >= min_length) & (length <= max_length)
        )

    for probe_block in probe_blocks:
        batches = map(
            filter_by_length,
            _read_block(
                probe_block["file"], _CHARS_PER_BATCH // probe_block["longest"] + 1
            ),
        )
        for batch in [indexed_rows] if probe_block["file"] == file else batches:
            yield batch.select(_LINE_KEY).filter(index.match_earlier(batch))


def _read_block(file: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(file)
    with filesystem.open_input_file(path) as source:
        yield from pq.ParquetFile(source, buffer_size=1 << 20).iter_batches(
            batch_size, use_threads=False
        )

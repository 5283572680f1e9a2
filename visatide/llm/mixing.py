"""Weighted source mixing using hash-based sampling thresholds.

A source upsampled 2.4 times contributes every document twice, plus a third copy of those whose hash is below a
threshold. The threshold is found from word-count histograms over the hash, so documents are neither sorted nor
shuffled. The hash is independent of the budget, so samples are nested: a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.llm.columns import doc_id, doc_text, split_words
from visatide.operators.joins import lookup_join, salt_by_hash
from visatide.operators.ordered import OrderedGroups
from visatide.workspace import settle, settle_compactly

_DRAW_BITS = 60
_BITS_PER_LEVEL = 12


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a list assigned
    round-robin to the sources in code point order, nulls last. The total target is ``budget`` times the corpus word
    count. Each source is capped at ``most_epochs`` times its size, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    most_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.most_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    Documents are never split, so a source misses its target by at most half a document. Null is treated as a regular
    source, and a source with no words contributes nothing. Duplicate rows are counted individually but are included
    or excluded together, as are a source's rows with a null id.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    joined = lookup_join(
        doc_sizes, _compute_thresholds(doc_sizes, config), ["key"], salt_by_hash("draw")
    )
    return joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row of ``docs`` by the number of copies that ``plan_mix`` assigns to it."""
    thresholds = _compute_thresholds(_compute_doc_sizes(docs, config), config)
    keyed_rows = docs.select(F.struct("*").alias("row"), *_sampling_columns(config))
    joined = lookup_join(keyed_rows, thresholds, ["key"], salt_by_hash("draw"))
    return joined.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    ).select("row.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return the source join key and the sampling hash. The key is never null and sorts the null source last."""
    source_key = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("mix"), F.lit(config.seed), doc_id()), 64 - _DRAW_BITS
    )
    return [source_key.alias("key"), sample_hash.alias("draw")]


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.size(split_words(doc_text())).cast("long").alias("size")
    return settle(
        docs.select(
            doc_id(),
            F.col("source").cast("string"),
            word_count,
            *_sampling_columns(config),
        )
    )


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")


def _assign_source_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    sources = doc_sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    if isinstance(config.weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    sorted_sources = OrderedGroups.by_sorting(
        sources.withColumn("all", F.lit(0)), ["all"], ["key"]
    )
    weights = F.lit([float(weight) for weight in config.weights])
    weight_index = (F.coalesce("rank", F.lit(0)) % len(config.weights)).cast("int")
    return sorted_sources.with_sum_before("rank", F.lit(1)).withColumn(
        "weight", F.get(weights, weight_index)
    )


def _compute_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count and number of full epochs by water-filling.

    The number of words per unit of weight is raised until uncapped sources absorb the excess from capped ones.
    """
    sources = settle_compactly(
        _assign_source_weights(doc_sizes, config).select("key", "source_size", "weight")
    )
    cap = F.col("source_size") * config.most_epochs
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        remaining_budget = F.sum("source_size") * float(config.budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level

    target = F.least(cap.cast("double"), F.col("weight") * level)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources.select(
        "key", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_thresholds(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Find the hash threshold that fills each source's final partial epoch, rounded to the nearest whole document."""
    targets = _compute_targets(doc_sizes, config)
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    boundaries = targets.select(
        "key", F.lit(0).alias("bucket"), remaining_words.alias("wanted")
    )
    for shift in reversed(range(0, _DRAW_BITS, _BITS_PER_LEVEL)):
        boundaries = settle_compactly(
            _refine_boundaries(
                doc_sizes, boundaries.select("key", "bucket", "wanted"), shift
            )
        )
        if boundaries.filter("lowest < highest").isEmpty():
            break

    threshold = F.col("lowest") + (2 * F.col("wanted") >= F.col("words")).cast("long")
    return targets.join(
        boundaries.select("key", threshold.alias("threshold")), "key", "left"
    ).fillna({"threshold": 0})


def _refine_boundaries(
    doc_sizes: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Split each source's boundary bucket and return the sub-bucket where the running word count crosses the target."""
    boundary_docs = lookup_join(
        doc_sizes.filter("size > 0"), boundaries, ["key"], salt_by_hash("draw"), "inner"
    ).filter(F.shiftright("draw", shift + _BITS_PER_LEVEL) == F.col("bucket"))
    histogram = boundary_docs.groupBy(
        "key", "wanted", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("words")
    return histogram.withColumn("wanted", F.col("wanted") - preceding_words).filter(
        "0 <= wanted AND wanted < words"
    )

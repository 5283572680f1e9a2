"""Personal data (PII) detection by bootstrapped contextual extraction (Brin, 1998; Agichtein and Gravano, 2000).

Emails, IP addresses, card numbers and phone numbers have fixed formats and serve as seeds. The words around each
candidate identifier form its context patterns. A pattern is trusted if most of the values it matches are trusted, and
a value is trusted if a trusted pattern matches it. Iterating finds identifiers in formats that no rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import bind
from visatide.llm.columns import select_docs_with_id
from visatide.llm.joins import left_join_by_id
from visatide.llm.mentions import (
    BASE_KINDS,
    IDENTIFIER,
    extract_cued_tokens,
    find_mentions,
    find_named_mentions,
    extract_tokens,
)
from visatide.operators.joins import lookup_join, salt_by_hash
from visatide.workspace import materialize_and_clean_up, settle_compactly

# Keywords that typically precede a credential or an official identifier.
CUE_WORDS = ("password", "secret", "token", "apikey", "passport", "ssn", "iban")

_SPAN = "struct<kind: string, start: long, end: long, confidence: double>"
_PLAIN_WORD = "^(?:[A-Z]?[a-z]++|[A-Z]++)$"

# Each score row holds a hash and a number, so this limits the broadcast to tens of megabytes.
_MAX_BROADCAST_SCORES = 500_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings: the maximum rounds, and a pattern's minimum support (trusted values) and confidence.

    A token is a sequence of ASCII letters and digits, optionally joined by ``_./-``. A token directly after one of the
    ``cues`` (case-insensitive) is also a seed, regardless of its length or digit count. If it is a plain word, as in
    "the secret of", only that occurrence is flagged and it propagates no confidence. Patterns only match tokens with
    at least six characters and three digits.
    """

    rounds: int = 3
    least_support: int = 3
    least_confidence: float = 0.7
    cues: Sequence[str] = CUE_WORDS


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``spans``: (kind, start, end, confidence) structs sorted by start.

    Spans of the base kinds have confidence 1 and are always included; ties on start are ordered email, ip, card,
    phone. Discovered spans have the kind ``identifier``. ``known`` can supply extra seeds, such as customer numbers,
    in a ``value`` column. Null or empty text has no spans. Duplicate rows get the same spans, and each distinct value
    counts once towards a pattern's support. Rows with a null id are dropped.
    """
    spans = materialize_and_clean_up(_find_spans, docs, bootstrap, known)
    empty_spans = F.array().cast(f"array<{_SPAN}>")
    return left_join_by_id(select_docs_with_id(docs), spans).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Spans already covered are skipped."""

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), length.cast("int")), ""
            )

        def redact_span(acc: Column, span: Column) -> Column:
            segment = F.concat(
                slice_text(acc["end"], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            updated = F.struct(
                F.concat(acc["text"], segment).alias("text"), span["end"].alias("end")
            )
            return F.when(span["end"] > acc["end"], updated).otherwise(acc)

        def finish(acc: Column) -> Column:
            return F.concat(acc["text"], slice_text(acc["end"], F.size(characters)))

        return F.aggregate(
            spans,
            F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
            redact_span,
            finish,
        )

    return F.when(F.size(spans) > 0, bind(F.split(text, ""), redact)).otherwise(text)


def _find_spans(
    docs: DataFrame, bootstrap: BootstrapConfig, known: DataFrame | None
) -> DataFrame:
    is_cued = _context_word("before", -1).isin(*bootstrap.cues)
    texts = select_docs_with_id(docs)
    format_matches = settle_compactly(find_mentions(docs))
    cued_tokens = texts.select(
        "doc_id", F.explode(extract_cued_tokens("text", bootstrap.cues)).alias("value")
    )
    cued = settle_compactly(_locate_values(docs, cued_tokens).filter(is_cued))
    is_plain = F.col("value").rlike(_PLAIN_WORD)

    extra_seeds = cued.filter(~is_plain).select("value")
    if known is not None:
        extra_seeds = extra_seeds.union(known.select(F.col("value").cast("string")))
    extra_seeds = settle_compactly(
        extra_seeds.select(F.xxhash64("value").alias("instance")).distinct()
    )
    tokens = texts.select("doc_id", F.explode(extract_tokens("text")).alias("value"))
    seed_tokens = _join_scores(
        tokens.withColumn("instance", F.xxhash64("value")),
        extra_seeds,
        "instance",
        salt_by_hash("doc_id"),
    )
    seed_matches = _locate_values(docs, seed_tokens).join(
        format_matches, ["doc_id", "start"], "left_anti"
    )
    mentions = settle_compactly(
        format_matches.unionByName(seed_matches).withColumn(
            "instance", F.xxhash64("value")
        )
    )

    seeds = (
        mentions.filter((F.col("kind") != IDENTIFIER) | is_cued)
        .select("instance")
        .union(extra_seeds)
    )
    graph = settle_compactly(
        mentions.select("instance", F.explode(_patterns()).alias("pattern")).distinct()
    )
    trusted = _propagate_confidence(
        graph,
        settle_compactly(seeds.distinct().withColumn("confidence", F.lit(1.0))),
        bootstrap,
    )

    plain_words = (
        cued.filter(is_plain)
        .join(mentions, ["doc_id", "start"], "left_anti")
        .withColumn("confidence", F.lit(1.0))
    )
    spans = (
        _join_scores(mentions, trusted, "instance", salt_by_hash("doc_id"))
        .drop("instance")
        .unionByName(plain_words)
    )
    kind_rank = F.array_position(F.lit([*BASE_KINDS, IDENTIFIER]), F.col("kind"))
    sortable_span = F.struct(
        "start", kind_rank, F.struct("kind", "start", "end", "confidence").alias("span")
    )
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )


def _locate_values(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Find the mentions of each ``value`` in the document with the matching ``doc_id``."""
    return find_named_mentions(
        docs,
        settle_compactly(
            values.groupBy("doc_id").agg(F.collect_set("value").alias("names"))
        ),
    )


def _context_word(context_col: str, index: int) -> Column:
    """Return the lowercased alphabetic word at ``index`` (1-based, negative from the end), or null if out of range."""
    return F.try_element_at(
        F.regexp_extract_all(F.lower(context_col), F.lit(r"\p{L}+"), 0), F.lit(index)
    )


def _patterns() -> Column:
    """Hash a mention's context patterns: the previous word, the previous two, the next word, and one on each side."""
    prev2 = _context_word("before", -2)
    prev1 = _context_word("before", -1)
    next1 = _context_word("after", 1)
    slot = F.lit("_")
    templates = (
        [prev1, slot],
        [prev2, F.lit(" "), prev1, slot],
        [slot, next1],
        [prev1, slot, next1],
    )
    return F.transform(
        F.array_compact(F.array(*(F.concat(*parts) for parts in templates))),
        lambda x: F.xxhash64(x),
    )


def _propagate_confidence(
    graph: DataFrame, trusted: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Alternately score patterns by their instances and instances by their best pattern.

    Stops when a round adds no trusted instances, or after ``bootstrap.rounds`` rounds.
    """
    # Smooth with one untrusted pseudo-count so rare patterns don't look certain. Decimal sums are order-independent.
    smoothed_confidence = F.sum(F.col("confidence").cast("decimal(10, 9)")).cast(
        "double"
    ) / (F.count("*") + 1)
    count = trusted.count()
    for _ in range(bootstrap.rounds):
        pattern_scores = (
            _join_scores(graph, trusted, "instance", salt_by_hash("pattern"), "left")
            .groupBy("pattern")
            .agg(
                F.count("confidence").alias("support"),
                smoothed_confidence.alias("confidence"),
            )
        )
        is_trusted = (F.col("support") >= bootstrap.least_support) & (
            F.col("confidence") >= bootstrap.least_confidence
        )
        patterns = settle_compactly(pattern_scores.filter(is_trusted).drop("support"))
        propagated = _join_scores(
            graph, patterns, "pattern", salt_by_hash("instance")
        ).select("instance", "confidence")
        max_scores = (
            propagated.union(trusted)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        trusted = settle_compactly(max_scores)
        count, prev_count = trusted.count(), count
        if count == prev_count:
            break
    return trusted


def _join_scores(
    df: DataFrame, scores: DataFrame, join_key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    return lookup_join(
        df, scores, [join_key], salt, how, most_broadcast_rows=_MAX_BROADCAST_SCORES
    )

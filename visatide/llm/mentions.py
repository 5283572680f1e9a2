"""Detect structured PII and candidate identifier tokens, with their offsets and surrounding context."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visatide.llm.columns import select_docs_with_id
from visatide.llm.joins import join_by_id
from visatide.operators.joins import split_by_bitmap_filter

BASE_KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "identifier"

_CONTEXT_CHARS = 48

_TOKEN = r"[A-Za-z0-9]++(?:[_./-][A-Za-z0-9]++)*+"


class _PiiPattern(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    doubled_digit_sums = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    terms = F.transform(
        digits,
        lambda digit, i: F.when(i % 2 == 1, F.get(doubled_digit_sums, digit)).otherwise(
            digit
        ),
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


# Possessive quantifiers and lookbehinds do not affect the matches. They keep matching time linear and prevent stack
# overflows on long inputs.
_PII_PATTERNS = {
    "email": _PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": _PiiPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": _PiiPattern(r"[0-9](?:[\x20-]?+[0-9])++", _is_card_number),
    "phone": _PiiPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    IDENTIFIER: _PiiPattern(
        r"(?<![A-Za-z0-9_./-])(?=[A-Za-z_./-]*+[0-9])[A-Za-z0-9]++(?:[_./-][A-Za-z0-9]++)*+",
        lambda value: (F.length(value) >= 6) & (F.length(_extract_digits(value)) >= 3),
    ),
}


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each mention's ``doc_id``, ``kind``, ``start``, ``end``, ``value`` and context (``before``, ``after``).

    For each kind, the leftmost non-overlapping matches are extracted and those that fail validation are dropped.
    Offsets are in code points, and ``end`` is exclusive. An ``identifier`` token must not overlap a mention of a base
    kind, and needs at least six characters and three digits; ``find_named_mentions`` finds tokens of any format.
    """
    return _locate_mentions(_explode_matches(select_docs_with_id(docs)))


def extract_tokens(text: Column | str) -> Column:
    """Extract runs of ASCII letters and digits, optionally joined by a single ``_``, ``.``, ``/`` or ``-``."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def extract_cued_tokens(text: Column | str, cues: Sequence[str]) -> Column:
    """Extract candidate tokens that follow a cue word. The final decision is based on each mention's context."""
    cue_pattern = "|".join(map(re.escape, cues)) or "(?!)"
    pattern = rf"(?iu:{cue_pattern})(?=[^\p{{L}}0-9]{{1,{_CONTEXT_CHARS}}}+({_TOKEN}))"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def find_named_mentions(docs: DataFrame, names_by_doc: DataFrame) -> DataFrame:
    """Find the tokens in each document's ``names`` array in ``names_by_doc``, with the schema of ``find_mentions``."""
    texts = join_by_id(
        split_by_bitmap_filter(select_docs_with_id(docs), names_by_doc, "doc_id")[0],
        names_by_doc,
    )

    def with_context(value: Column, index: Column) -> Column:
        def rebuild_text(start: Column, count: Column) -> Column:
            gaps, values = (
                F.slice(name, start + 1, count) for name in ("gaps", "values")
            )
            segments = F.zip_with(
                gaps, values, lambda gap, token: F.concat_ws("", gap, token)
            )
            return F.array_join(segments, "")

        # A token and its gap span at least two characters, so _CONTEXT_CHARS // 2 tokens cover the context.
        context_tokens = F.lit(_CONTEXT_CHARS // 2)
        gap = F.get("gaps", index)
        lookback = F.least(index, context_tokens)
        is_valid = F.array_contains("names", value)
        return F.struct(
            index.alias("number"),
            value.alias("value"),
            F.length(gap).alias("gap"),
            F.when(
                is_valid,
                F.right(
                    F.concat(rebuild_text(index - lookback, lookback), gap),
                    F.lit(_CONTEXT_CHARS),
                ),
            ).alias("before"),
            F.when(
                is_valid,
                F.left(rebuild_text(index + 1, context_tokens), F.lit(_CONTEXT_CHARS)),
            ).alias("after"),
            is_valid.alias("valid"),
        )

    tokens_and_gaps = F.struct(
        extract_tokens("text").alias("values"), F.split("text", _TOKEN).alias("gaps")
    )
    tokenized = texts.select("doc_id", "names", F.inline(F.array(tokens_and_gaps)))
    tokens = tokenized.select(
        "doc_id",
        F.lit(IDENTIFIER).alias("kind"),
        F.inline(F.transform("values", with_context)),
    )
    is_identifier = F.col("kind") == IDENTIFIER
    return _locate_mentions(
        _explode_matches(texts).filter(~is_identifier).unionByName(tokens)
    ).filter(is_identifier)


def _locate_mentions(matches: DataFrame) -> DataFrame:
    matches = matches.repartition("doc_id").dropDuplicates(["doc_id", "kind", "number"])
    kind_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    spans = (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(kind_window)
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .filter("valid")
    )

    is_base_kind = F.col("kind") != IDENTIFIER
    doc_window = Window.partitionBy("doc_id")
    prev_base_end = F.max(F.when(is_base_kind, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base_kind, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_base_end > F.col("start")) | (next_base_start < F.col("end")),
        F.lit(False),
    )
    mentions = spans.withColumn("overlaps", overlaps).filter(
        is_base_kind | ~F.col("overlaps")
    )
    return mentions.select("doc_id", "kind", "start", "end", "value", "before", "after")


def _explode_matches(texts: DataFrame) -> DataFrame:
    """Return one row per regex match. Offsets are derived later from the lengths of preceding matches and gaps."""

    def extract_matches(kind: str) -> Column:
        pattern = _PII_PATTERNS[kind].pattern
        matches = F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("values"),
            F.split("text", pattern).alias("gaps"),
        )
        return (
            F.when(F.col("text").contains("@"), matches) if kind == "email" else matches
        )

    def with_context(value: Column, index: Column) -> Column:
        gap = F.get("gaps", index)
        return F.struct(
            index.alias("number"),
            value.alias("value"),
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", index + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    matches_by_kind = texts.filter(F.col("text").rlike("[0-9@]")).select(
        "doc_id", F.inline(F.array(*map(extract_matches, _PII_PATTERNS)))
    )
    is_valid = F.coalesce(
        *(
            F.when(F.col("kind") == kind, pii_pattern.is_valid(F.col("value")))
            for kind, pii_pattern in _PII_PATTERNS.items()
        )
    )
    return matches_by_kind.select(
        "doc_id", "kind", F.inline(F.transform("values", with_context))
    ).withColumn("valid", is_valid)

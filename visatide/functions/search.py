"""Parse and match user-entered search terms.

Matching is case-insensitive. A term with ``*`` (zero or more characters) or ``?`` (one character) must match the
whole value; any other term is a substring match. All other characters are literal, and a blank term matches
everything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visatide.functions.arrays import bind, tabulate
from visatide.functions.text import blank_to_null

_FRAGMENT_LENGTHS = (4, 3, 2, 1)


def parse_search_term(raw_term: Column | str) -> Column:
    """Parse user input into a struct of ``text`` (null if blank) and a LIKE ``pattern`` (null without wildcards)."""
    text = F.lower(blank_to_null(raw_term))
    pattern = F.translate(F.regexp_replace(text, r"[\\%_]", r"\\$0"), "*?", "%_")
    return F.struct(
        text.alias("text"), F.when(text.rlike("[*?]"), pattern).alias("pattern")
    )


def matches_term(value: Column | str, term: Column) -> Column:
    """Match a value against a ``parse_search_term`` result. A blank term matches everything; no other matches null."""
    lowered = F.lower(value)
    text = term["text"]
    pattern = term["pattern"]
    return text.isNull() | F.when(pattern.isNull(), lowered.contains(text)).otherwise(
        F.like(lowered, pattern)
    )


def term_fragment(term: Column) -> Column:
    """Return an n-gram that every match of a parsed search term contains; null if the term has only wildcards."""
    return F.coalesce(
        *(
            F.regexp_substr(term["text"], F.lit(f"[^*?]{{{length}}}"))
            for length in _FRAGMENT_LENGTHS
        )
    )


def value_fragments(value: Column | str) -> Column:
    """Return the value's distinct n-grams, which equi-join with ``term_fragment`` to find candidate matches."""

    def build_ngrams(lowered: Column, length: int) -> Column:
        return tabulate(
            F.length(lowered) - (length - 1),
            lambda start: F.substring(lowered, start + 1, length),
        )

    return bind(
        F.lower(value),
        lambda text: F.array_distinct(
            F.concat(*(build_ngrams(text, n) for n in _FRAGMENT_LENGTHS))
        ),
    )

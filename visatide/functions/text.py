"""Text cleaning and number parsing functions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ZERO_WIDTH_SPACE = "\u200b"
NO_BREAK_SPACE = "\xa0"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` only removes U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_column(col_name: str) -> Column:
    """Trim like ``strip``, with a fast path for values that start and end with visible ASCII characters."""
    encoded = F.col(col_name).cast("binary")
    starts_visible, ends_visible = (
        F.substring(encoded, pos, 1).between(F.lit(b"!"), F.lit(b"~"))
        for pos in (1, -1)
    )
    return F.when(starts_visible & ends_visible, F.col(col_name)).otherwise(
        strip(col_name)
    )


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and return null if the result is empty."""
    return empty_to_null(strip(text))


def is_non_empty(text: Column | str) -> Column:
    """Return a filter condition that keeps values that are neither null nor empty."""
    return (F.col(text) if isinstance(text, str) else text) != ""


def drop_zero_width(text: Column | str) -> Column:
    """Remove zero-width spaces and trim whitespace."""
    return strip(F.replace(text, F.lit(ZERO_WIDTH_SPACE)))


def scrub(text: Column | str) -> Column:
    """Remove zero-width spaces, replace no-break spaces with regular spaces and trim whitespace."""
    return drop_zero_width(F.replace(text, F.lit(NO_BREAK_SPACE), F.lit(" ")))


def strip_trailing_newline(text: Column | str) -> Column:
    """Remove one trailing LF, since a final line break does not start a new line."""
    return F.left(text, F.length(text) - F.endswith(text, F.lit("\n")).cast("int"))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring case."""
    lowered = F.lower(text)
    return reduce(
        or_,
        (F.contains(lowered, F.lit(keyword.lower())) for keyword in keywords),
        F.lit(False),
    )


def parse_unsigned_int(text: Column | str, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a long; return null for any other input."""
    return F.regexp_substr(text, F.lit(rf"\A[0-9]{{1,{max_digits}}}\z")).cast("long")


def parse_formatted_int(text: Column | str) -> Column:
    """Parse a formatted integer such as ``1,204``; return null for values such as ``3,400*`` or ``TBC``."""
    return parse_unsigned_int(F.replace(text, F.lit(",")), 9)


def replace_non_ascii(text: Column | str, replacement: str) -> Column:
    """Replace each non-ASCII code point with ``replacement``."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", replacement)

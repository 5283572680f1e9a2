"""Helpers for snapshot months, which arrive as ``MM/YYYY`` strings and therefore do not sort chronologically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_MONTH = r"\A(?:0[1-9]|1[0-2])/[0-9]{4}\z"


def is_month(text: Column | str) -> Column:
    """Check whether the text is exactly ``MM/YYYY``; null input returns null."""
    return F.regexp_like(text, F.lit(VALID_MONTH))


def month_number(valid_month: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    year = F.substring(valid_month, 4, 4).try_cast("int")
    return year * 12 + F.substring(valid_month, 1, 2).try_cast("int") - 1


def month_number_to_date(number: Column | str) -> Column:
    """Convert a month number to the first day of that month."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), number)


def parse_month(text: Column | str) -> Column:
    """Return the first day of the month, or null if the text is not a valid month."""
    return F.when(is_month(text), month_number_to_date(month_number(text)))


def month_to_folder(valid_month: Column | str) -> Column:
    """Format the month as ``YYYY-MM``, which sorts chronologically and is safe in a path."""
    return F.concat(
        F.substring(valid_month, 4, 4), F.lit("-"), F.substring(valid_month, 1, 2)
    )


def folder_to_month(folder: str) -> str:
    """Convert a ``YYYY-MM`` folder name back to the stored ``MM/YYYY`` format."""
    year, month = folder.split("-")
    return f"{month}/{year}"

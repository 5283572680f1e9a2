"""Column definitions for EOI records, and the filters and views shared by most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.months import is_month, month_number
from visatide.functions.search import matches_term, parse_search_term
from visatide.functions.text import WHITE_SPACE, parse_unsigned_int
from visatide.operators.latest import get_latest_per_key
from visatide.operators.sizing import repartition_if_large

# All dimensions of a record, in the dashboard's index order.
DIMENSIONS = (
    "as_at_month",
    "month_submitted",
    "visa_type",
    "occupation_group",
    "occupation",
    "eoi_status",
    "points",
    "english_score",
    "partner_skills_score",
    "local_study",
    "regional_study",
    "professional_year",
    "nominated_state",
)

# Export dimensions other than the month.
CELL_DIMENSIONS = ("visa_type", "occupation", "eoi_status", "points", "nominated_state")
EXPORT_DIMENSIONS = ("as_at_month", *CELL_DIMENSIONS)

# Export column headers: the export dimensions in order, then the count.
EXPORT_HEADERS = (
    "As At Month",
    "Visa Type",
    "Occupation",
    "EOI Status",
    "Points",
    "Nominated State",
    "Count EOIs",
)

# Deduplication order: the record that sorts last for an EOI and month is the current one.
ARRIVAL_ORDER = ("loaded_at", "record_id")

SUBMITTED, INVITED, HOLD, LODGED, CLOSED = STATUSES = (
    "SUBMITTED",
    "INVITED",
    "HOLD",
    "LODGED",
    "CLOSED",
)


@dataclass(frozen=True)
class Selection:
    """Up to four filters combined with AND. ``point`` must equal the points string; the others are search terms."""

    occupation: str | None = None
    point: str | None = None
    nominated_state: str | None = None
    visa_type: str | None = None

    def terms(self) -> list[str]:
        """Return the four terms, normalized so that case and surrounding whitespace do not affect equality."""
        search_terms = (self.occupation, self.nominated_state, self.visa_type)
        return [
            _trim_term(self.point),
            *(_trim_term(term).lower() for term in search_terms),
        ]

    def tests(self) -> dict[str, Column]:
        """Map each column that has a non-blank term to its filter predicate."""
        search_terms = {
            "occupation": self.occupation,
            "nominated_state": self.nominated_state,
            "visa_type": self.visa_type,
        }
        predicates = (
            {"points": F.col("points") == _trim_term(self.point)}
            if _trim_term(self.point)
            else {}
        )
        parsed_terms = {
            name: parse_search_term(F.lit(raw_term))
            for name, raw_term in search_terms.items()
            if _trim_term(raw_term)
        }
        return predicates | {
            name: matches_term(name, term) for name, term in parsed_terms.items()
        }

    def condition(self) -> Column:
        """Combine all predicates into a single filter condition."""
        return reduce(and_, self.tests().values(), F.lit(True))


def _trim_term(term: str | None) -> str:
    return (term or "").strip(WHITE_SPACE)


def filter_valid_months(records: DataFrame) -> DataFrame:
    """Filter to the records with a valid snapshot month."""
    return records.filter(is_month("as_at_month"))


def get_monthly_snapshots(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``eoi_id``, ``month`` (a month number) and ``columns`` from the latest record per EOI and month."""
    valid_df = filter_valid_months(records).select(
        "eoi_id", month_number("as_at_month").alias("month"), *ARRIVAL_ORDER, *columns
    )
    keys = ["eoi_id", "month"]
    return get_latest_per_key(
        repartition_if_large(valid_df, *keys), keys, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def parse_points(column: Column | str = "points") -> Column:
    """Parse points as an integer; values such as ``75+`` or ``n/a`` become null."""
    return parse_unsigned_int(column, 3).cast("int")

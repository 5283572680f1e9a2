"""Process a batch of export requests with a single aggregation of the EOI records."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import size_or_zero
from visatide.functions.months import month_number
from visatide.functions.search import (
    matches_term,
    parse_search_term,
    term_fragment,
    value_fragments,
)
from visatide.functions.text import blank_to_null
from visatide.operators.joins import lookup_join, salt_by_hash, split_by_bitmap_filter
from visatide.plans.eoi.cube import count_eois
from visatide.plans.eoi.records import (
    CELL_DIMENSIONS,
    EXPORT_DIMENSIONS,
    filter_valid_months,
)
from visatide.sources.sinks import gathered, write_csv, write_report
from visatide.sources.versioned import VersionedTable
from visatide.workspace import settle

# Maximum number of (request, join key) pairs to broadcast. Each is on the order of a hundred bytes.
MAX_BROADCAST_PAIRS = 200_000

_SEARCH_DIMENSIONS = ("occupation", "nominated_state", "visa_type")


def compute_request_counts(
    requests: DataFrame,
    records: DataFrame,
    most_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return the EOI counts over the six export dimensions for each request.

    Search terms only filter on exported dimensions, so a count is the same for every request that selects it, and
    requests are joined to the aggregated counts instead of the records. The join key (``route``) is an occupation
    matching the request's term or, if the request does not restrict occupations, a requested month. A fixed-size
    bitmap filter drops records with no matching join key before the shuffle.
    """
    records = filter_valid_months(records)
    keyed_requests_df = settle(_with_request_join_keys(requests, records))
    full_scan_months = keyed_requests_df.select(F.collect_set("asked_month")).scalar()
    month_key = F.when(
        F.array_contains(full_scan_months, F.col("as_at_month")),
        _build_join_key("as_at_month"),
    )
    candidates_df, _ = split_by_bitmap_filter(
        records.select(
            "eoi_id",
            *EXPORT_DIMENSIONS,
            F.xxhash64(month_key.otherwise(_build_join_key("occupation"))).alias(
                "hash"
            ),
        ),
        keyed_requests_df.select(F.xxhash64("route").alias("hash")),
        "hash",
    )
    join_keys = F.explode(
        F.array(_build_join_key("occupation"), _build_join_key("as_at_month"))
    )
    counts_df = count_eois(candidates_df, EXPORT_DIMENSIONS).withColumn(
        "route", join_keys
    )
    joined_df = lookup_join(
        counts_df,
        keyed_requests_df,
        ["route"],
        salt_by_hash(*EXPORT_DIMENSIONS),
        "inner",
        most_broadcast_pairs,
    )
    return joined_df.filter(_matches_request()).select(
        "request_id", *EXPORT_DIMENSIONS, "eoi_count"
    )


def export_requests(
    requests: DataFrame, records: DataFrame, batch_dir: str
) -> DataFrame:
    """Write one CSV export per request under ``batch_dir``, and return all exports in the batch.

    A request is recorded in the ledger only after its export is committed. A restart with the same ``batch_dir``
    processes only the requests missing from the ledger, overwriting any output an earlier attempt left for them.
    """
    ledger = VersionedTable(requests.sparkSession, f"{batch_dir}/ledger")
    pending_df = requests.join(
        ledger.read_or_empty(requests), "request_id", "left_anti"
    )

    counts_df = gathered(compute_request_counts(pending_df, records), "request_id")
    sorted_df = counts_df.sortWithinPartitions(
        "request_id", month_number("as_at_month").desc(), *CELL_DIMENSIONS
    )
    exports_df = write_csv(
        sorted_df, f"{batch_dir}/exports", ["request_id"], keep_other_folders=True
    )

    unmatched_df = requests.join(
        exports_df.select("request_id").distinct(), "request_id", "left_anti"
    )
    write_report(
        unmatched_df, f"{batch_dir}/unmatched_requests", "requests that match nothing"
    )
    ledger.merge(pending_df.select("request_id"), DataFrame.distinct)
    return exports_df


def _build_join_key(dimension: str) -> Column:
    return F.concat(F.lit(f"{dimension}="), F.col(dimension))


def _with_request_join_keys(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per request and join key. Candidate occupations come from a join on a shared text fragment."""
    terms_df = requests.select(
        "request_id",
        "as_at_months",
        blank_to_null("point").alias("point"),
        *(parse_search_term(name).alias(f"{name}_term") for name in _SEARCH_DIMENSIONS),
    )
    fragment = term_fragment(F.col("occupation_term"))
    by_occupation_df = (
        records.select("occupation")
        .distinct()
        .withColumn("fragment", F.explode(value_fragments("occupation")))
        .join(terms_df.withColumn("fragment", fragment), "fragment")
        .filter(matches_term("occupation", F.col("occupation_term")))
        .select(*terms_df.columns, _build_join_key("occupation").alias("route"))
    )
    available_months = (
        records.select("as_at_month")
        .distinct()
        .select(F.collect_set("as_at_month"))
        .scalar()
    )
    requested_months = F.when(
        size_or_zero("as_at_months") > 0, F.array_distinct("as_at_months")
    ).otherwise(available_months)
    by_month_df = (
        terms_df.filter(fragment.isNull())
        .withColumn("months", requested_months)
        .withColumn("as_at_month", F.explode("months"))
        .select(
            *terms_df.columns,
            _build_join_key("as_at_month").alias("route"),
            F.col("as_at_month").alias("asked_month"),
        )
    )
    return by_occupation_df.unionByName(by_month_df, allowMissingColumns=True)


def _matches_request() -> Column:
    matches_points = F.isnull("point") | (F.col("points") == F.col("point"))
    matches_month = (size_or_zero("as_at_months") == 0) | F.array_contains(
        "as_at_months", F.col("as_at_month")
    )
    return reduce(
        and_,
        (matches_term(name, F.col(f"{name}_term")) for name in _SEARCH_DIMENSIONS),
        matches_points & matches_month,
    )

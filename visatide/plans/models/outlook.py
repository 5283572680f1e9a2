"""Project the future status of a submitted EOI using one Markov chain per occupation group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.text import is_non_empty
from visatide.plans.eoi.records import CLOSED, LODGED, STATUSES, SUBMITTED
from visatide.plans.pool.movement import monthly_steps

_TERMINAL_STATUSES = (LODGED, CLOSED)

# For each month, multiply the previous status distribution by the transition matrix and append the result.
_MARKOV_PROJECTION_SQL = """
aggregate(
    sequence(1, {months}),
    array(start),
    (path, month) -> array_append(path, aggregate(
        zip_with(element_at(path, -1), matrix, (chance, row) -> transform(row, move -> chance * move)),
        transform(start, chance -> 0D),
        (total, share) -> zip_with(total, share, (a, b) -> a + b))))
"""


def project_status_probabilities(records: DataFrame, months: int) -> DataFrame:
    """Return the probability of each status 1 to ``months`` months ahead, starting from SUBMITTED.

    Records are aggregated into one 5x5 transition matrix per group, which is applied within that group's row.
    Terminal statuses and statuses with no observed outgoing transitions are absorbing states.
    """
    transition_matrix = F.array(*map(_compute_transition_probabilities, STATUSES))
    chains = _count_transitions(records).withColumns(
        {"matrix": transition_matrix, "start": _one_hot_encode(SUBMITTED)}
    )
    distributions = F.expr(_MARKOV_PROJECTION_SQL.format(months=int(months)))
    probability_by_status = F.map_from_arrays(F.lit(list(STATUSES)), "chances")
    return (
        chains.select(
            "occupation_group",
            F.posexplode(distributions).alias("months_ahead", "chances"),
        )
        .filter(F.col("months_ahead").between(1, months))
        .select(
            "occupation_group",
            "months_ahead",
            F.explode(probability_by_status).alias("eoi_status", "probability"),
        )
    )


def _count_transitions(records: DataFrame) -> DataFrame:
    """Return each occupation group's ``moves``, a map from ``FROM>TO`` to the transition count."""
    has_valid_statuses = F.col("eoi_status").isin(*STATUSES) & F.col(
        "next_status"
    ).isin(*STATUSES)
    return (
        monthly_steps(records, "occupation_group")
        .filter(is_non_empty("occupation_group") & has_valid_statuses)
        .groupBy(
            "occupation_group",
            F.concat_ws(">", "eoi_status", "next_status").alias("move"),
        )
        .count()
        .groupBy("occupation_group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("move", "count"))).alias("moves")
        )
    )


def _compute_transition_probabilities(status: str) -> Column:
    if status in _TERMINAL_STATUSES:
        return _one_hot_encode(status)
    counts = [
        F.zeroifnull(F.try_element_at("moves", F.lit(f"{status}>{next_status}")))
        for next_status in STATUSES
    ]
    total = sum(counts)
    return F.when(
        total > 0, F.transform(F.array(*counts), lambda count: count / total)
    ).otherwise(_one_hot_encode(status))


def _one_hot_encode(status: str) -> Column:
    return F.lit([float(other == status) for other in STATUSES])

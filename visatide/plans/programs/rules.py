"""Classify program page text using a table of keyword rules evaluated in priority order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.fetches import is_successful_with_content
from visatide.functions.markup import extract_page_text
from visatide.operators.joins import lookup_join, salt_by_hash

FETCH_ORDER = ("fetched_at", "page_id")


def classify_pages(
    pages: DataFrame,
    programs: DataFrame,
    rules: DataFrame,
    keep_unwatched: bool = False,
) -> DataFrame:
    """Replace ``html`` in monitored states' pages with ``reachable``, the first matching ``rule_id`` and ``status``.

    The result includes the program columns. Each state's rules are joined as a single array to avoid row fan-out.
    If ``keep_unwatched`` is set, pages from unmonitored states are kept with a null status.
    """
    program_rules = programs.join(_group_rules_by_state(rules), "state", "left")
    evaluated = _with_rule_matches(
        pages, program_rules, "left" if keep_unwatched else "inner"
    )
    with_first_match = evaluated.withColumn("decider", F.get("matches", 0))
    return with_first_match.withColumns(
        {
            "rule_id": F.col("decider.rule_id"),
            "status": F.coalesce("decider.status", "default_status"),
        }
    ).drop("tested", "matches", "decider")


def compute_rule_coverage(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the pages on which each rule was evaluated, matched, matched first, or was shadowed by an earlier rule."""
    evaluated = _with_rule_matches(
        pages.filter(is_successful_with_content("html")),
        _group_rules_by_state(rules),
        "inner",
    )
    match_patterns = evaluated.groupBy(
        "tested", F.col("matches.rule_id").alias("matched")
    ).count()
    rule_results = match_patterns.withColumn("rule_id", F.explode("tested"))

    def count_pages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = rule_results.groupBy("rule_id").agg(
        F.sum("count").alias("pages_tested"),
        count_pages_if(F.array_contains("matched", F.col("rule_id"))).alias(
            "pages_matched"
        ),
        count_pages_if(F.get("matched", 0) == F.col("rule_id")).alias("pages_decided"),
    )
    coverage = (
        rules.select("rule_id", "state", "priority")
        .join(counts, "rule_id", "left")
        .fillna(0)
    )
    return coverage.withColumn(
        "pages_shadowed", F.col("pages_matched") - F.col("pages_decided")
    )


def _group_rules_by_state(rules: DataFrame) -> DataFrame:
    """Collect each state's rules into a sorted array. Rules are handwritten and few, so the array stays small."""
    rule = F.struct("priority", "rule_id", "status", "all_of", "any_of")
    return rules.groupBy("state").agg(F.sort_array(F.collect_list(rule)).alias("rules"))


def _with_rule_matches(
    pages: DataFrame, rules_by_state: DataFrame, how: str
) -> DataFrame:
    def contains_phrase(phrase: Column) -> Column:
        return F.contains("text", phrase)

    def matches_rule(rule: Column) -> Column:
        any_of_satisfied = (F.array_size(rule["any_of"]) == 0) | F.exists(
            rule["any_of"], contains_phrase
        )
        return (
            F.col("reachable")
            & F.forall(rule["all_of"], contains_phrase)
            & any_of_satisfied
        )

    page_texts = (
        pages.withColumn("reachable", is_successful_with_content("html"))
        .withColumn("text", extract_page_text("html"))
        .drop("html")
    )
    return (
        lookup_join(page_texts, rules_by_state, ["state"], salt_by_hash("page_id"), how)
        .withColumns(
            {
                "tested": F.col("rules.rule_id"),
                "matches": F.filter("rules", matches_rule),
            }
        )
        .drop("text", "rules")
    )

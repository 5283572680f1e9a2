"""Quality rules, applied to documents and to the hosts that they come from.

A host whose documents mostly break the rules is not trusted with its other documents either. A raw failure rate says
little about a host with three documents, so rates are shrunk towards a beta prior that is fitted to all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import bind, tabulate
from visatide.llm.columns import WORD, doc_id, doc_text, split_words
from visatide.llm.joins import anti_join_by_id
from visatide.operators.joins import lookup_join, salt_by_hash
from visatide.workspace import settle, settle_compactly

REPEAT_WINDOW = 5

# Characters that are common in markup, menus and spam, and rare in prose.
SYMBOL = r"[#*$%&|<>]"

# The prior counts as this many documents at least and at most, so one document never decides and many always do.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits for a document, and the shrunk share of failing documents above which a host is blocked."""

    least_words: int = 10
    most_repeat_percent: int = 20
    most_symbols_per_word: float = 0.1
    most_dup_line_share: float = 0.5
    most_host_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Measure every row, and decide whether it is ``kept``: it must break no rule, and its host must not be blocked.

    The measures are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line) and ``n_repeat_words`` (words in a five-word window that the text has twice).
    ``base_failed`` marks texts that are too short or too repetitive, and ``failed_rules`` names all broken rules.

    The column ``host`` holds URLs or host names. Null and empty texts are too short. A row without a host answers
    only for itself. Repeated rows, and rows without an id, are each judged and each count towards their host.
    A value that equals a limit passes.
    """
    measured = settle(_compute_metrics(docs, rules, host))
    verdicts = aggregate_host_quality(measured, rules).select(
        "host", "host_rate", "host_blocked"
    )
    judged = lookup_join(measured, verdicts, ["host"], salt_by_hash("doc_id")).fillna(
        {"host_blocked": False}
    )
    kept = (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    base = [name for name in measured.columns if name not in ("failed_rules", "host")]
    return judged.select(*base, kept.alias("kept"), "failed_rules", *verdicts.columns)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that ``judge_documents`` keeps, except those without an id."""
    rejected = settle(
        evaluate_documents(docs, rules, host).filter("NOT kept").select("doc_id")
    )
    return anti_join_by_id(docs.filter(F.isnotnull("doc_id")), rejected)


def aggregate_host_quality(
    judged: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Sum ``failed_rules`` up by ``host``: ``n_docs``, ``n_failed``, the shrunk ``host_rate`` and ``host_blocked``."""
    counts = F.count("*").alias("n_docs"), F.count_if(F.size("failed_rules") > 0).alias(
        "n_failed"
    )
    hosts = settle_compactly(
        judged.filter(F.isnotnull("host")).groupBy("host").agg(*counts)
    )
    mean, strength = _fit_beta_prior(hosts)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumns(
        {"host_rate": rate, "host_blocked": rate > rules.most_host_rate}
    )


def normalize_host(origin: Column) -> Column:
    """Reduce a URL or a host name to the host in lower case and without ``www.``; a blank one is null."""
    name = F.lower(
        F.coalesce(F.try_parse_url(F.trim(origin), F.lit("HOST")), F.trim(origin))
    )
    return F.nullif(F.regexp_replace(name, r"\Awww\.", ""), F.lit(""))


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit the prior's mean and strength by moments (Kleinman, 1973): the spread of rates beyond that of chance."""
    size = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    count, total, failures, squares, weighted = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    weakest, strongest = _PRIOR_STRENGTH
    mean = failures / total if count else 0.0
    if count < 2 or total == count or mean in (0.0, 1.0):
        return mean, weakest

    excess = (weighted - total * mean**2) / (mean * (1 - mean)) - (count - 1)
    correlation = excess / (total - squares / total - (count - 1))
    return mean, (
        min(max(1 / correlation - 1, weakest), strongest)
        if correlation > 0
        else strongest
    )


def _compute_metrics(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    parts = docs.select(
        doc_id(),
        normalize_host(F.col(host).cast("string")).alias("host"),
        split_words(doc_text()).alias("words"),
        F.filter(F.split(doc_text(), "\n"), lambda line: line.rlike(WORD)).alias(
            "lines"
        ),
        F.regexp_count(doc_text(), F.lit(SYMBOL)).alias("symbols"),
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
    }
    # As the output of a generator, the measures are not computed again for each rule that mentions them.
    row = F.struct(
        *(value.cast("long").alias(name) for name, value in measures.items())
    )
    measured = parts.select("doc_id", F.inline(F.array(row)), "host")

    words = F.col("n_words")
    broken = {
        "too_short": words < rules.least_words,
        "repetitive": 100 * F.col("n_repeat_words") > rules.most_repeat_percent * words,
        "symbols": F.col("n_symbols") > rules.most_symbols_per_word * words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.most_dup_line_share * F.col("n_lines"),
    }
    names = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in broken.items()))
    )
    verdicts = {
        "base_failed": broken["too_short"] | broken["repetitive"],
        "failed_rules": names,
    }
    return measured.withColumns(verdicts).drop("n_lines")


def _count_repeated_words(words: Column) -> Column:
    """Count the words that repeated windows cover. Only a text that has such a window pays for sorting them."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(
            bind(bind(ordered, repeated_starts), covered)
        )

    def window_hash(start: Column) -> Column:
        return F.xxhash64(F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)))

    return bind(tabulate(F.size(words) - (REPEAT_WINDOW - 1), window_hash), count)

"""Group related occupation labels across renames, code changes and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.text import strip_column
from visatide.operators.components import connected_components
from visatide.operators.joins import salt_by_hash, salted_join, with_group_totals
from visatide.plans.eoi.cube import count_eois
from visatide.workspace import settle

_CODE_DIGITS = 6


def group_linked_labels(records: DataFrame) -> DataFrame:
    """Group labels that share a code or a title, directly or transitively.

    Each occupation code is a graph node. Codes that share a title are linked to the smallest of them, which
    yields the same connected components as linking every pair.
    """
    normalized = records.select(
        "eoi_id", F.lower(strip_column("occupation")).alias("label")
    )
    counts = count_eois(
        normalized.filter(F.col("label").rlike(rf"(?s)\A[0-9]{{{_CODE_DIGITS}}} .")),
        ["label"],
    )
    labels = settle(counts).withColumns(
        {
            "node": F.substring("label", 1, _CODE_DIGITS),
            "title": F.substr("label", F.lit(_CODE_DIGITS + 2)),
        }
    )

    salt = salt_by_hash("label")
    edges = with_group_totals(labels, ["title"], salt, dst=F.min("node")).select(
        F.col("node").alias("src"), "dst"
    )
    joined = salted_join(labels, connected_components(edges), ["node"], salt)
    members = joined.select(
        "label", "eoi_count", F.coalesce("component", "node").alias("component")
    )
    families = with_group_totals(
        settle(members),
        ["component"],
        salt,
        family=F.min("label"),
        family_size=F.count("*"),
    )
    return families.select("label", "family", "family_size", "eoi_count")

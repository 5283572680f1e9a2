"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.operators.joins import salt_by_hash, salted_join
from visatide.workspace import settle_compactly


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Assign an arbitrary ``component`` id to each ``node`` in the (``src``, ``dst``) edges, ignoring self-loops.

    Each iteration merges every node into the lowest-hash node known to be reachable from it, then recurses on the
    contracted graph. This removes a constant fraction of the nodes regardless of topology, so even a long chain
    converges in a logarithmic number of iterations.
    """
    undirected = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    edges = settle_compactly(undirected.where("src <> dst").distinct())
    assignments = settle_compactly(_assign_component_labels(edges, seed))
    labels = assignments.select("node", "component")
    if assignments.where("contested").isEmpty():
        return labels

    final_labels = connected_components(_contract_edges(edges, labels), seed + 1).toDF(
        "component", "final"
    )
    resolved = salted_join(labels, final_labels, ["component"], salt_by_hash("node"))
    return settle_compactly(
        resolved.select("node", F.coalesce("final", "component").alias("component"))
    )


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each batch of edges and label each node with its lowest-hash root.

    A node is ``contested`` if batches assign it different roots. If no node is contested, the labels are final.
    """

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = pd.concat([batch["src"], batch["dst"]])
            rank_order = np.argsort(
                np.concatenate([batch["src_rank"], batch["dst_rank"]])
            )
            nodes = pd.Index(endpoints.iloc[rank_order].unique())
            src, dst = np.split(nodes.get_indexer(endpoints), 2)
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "leader": nodes[root]})

    ranked_edges = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    local_roots = ranked_edges.mapInPandas(
        find_local_roots, edges.toDF("node", "leader").schema
    )
    return local_roots.groupBy("node").agg(
        F.min(F.struct(F.xxhash64(F.lit(seed), "leader"), "leader"))["leader"].alias(
            "component"
        ),
        (F.min("leader") != F.max("leader")).alias("contested"),
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        labeled = salted_join(
            edges,
            labels.withColumnRenamed("node", endpoint),
            [endpoint],
            salt_by_hash(other_endpoint),
        )
        edges = labeled.select(
            F.col("component").alias(endpoint), other_endpoint
        ).distinct()
    return edges

"""Connected components of a graph of any size and shape, by randomised contraction."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from martwright.llm.arrays import mix64
from martwright.operators.joins import Lookup, skew_aware_join, star_join
from martwright.scratch import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` must have two bigint columns. In each round, every task contracts its partition of the edges
    into stars, and every node is then merged into its centre with the lowest random rank. Each round shrinks
    a component by a constant factor, so even a long chain converges in O(log n) rounds.
    """
    edges = materialize(edges.toDF("node", "centre").distinct(), "edges")
    mappings = []
    while num_edges := edges.count():
        partitioned = edges.repartition(math.ceil(num_edges / edges_per_task))
        stars = partitioned.mapInArrow(
            partial(_contract_partition, seed=len(mappings)),
            "node bigint, centre bigint, rank bigint",
        )
        stars = materialize(stars, "stars")
        mapping = materialize(
            stars.groupBy("node").agg(min_by("centre", "rank").alias("component")),
            "merges",
        )
        mappings.append(mapping)
        labelled_edges = star_join(
            stars,
            [
                Lookup(mapping, ["node"]),
                Lookup(mapping.toDF("centre", "other"), ["centre"]),
            ],
        )
        remaining_edges = labelled_edges.filter("component != other").selectExpr(
            "component AS node", "other AS centre"
        )
        edges = materialize(remaining_edges.distinct(), "edges")

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = skew_aware_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = materialize(
            resolved.select("node", coalesce("final", "component").alias("component")),
            "components",
        )
    return labels


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> pa.RecordBatch:
    """Return each ``node`` of the edges, the ``centre`` of its local component and that centre's random ``rank``."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    ranks = mix64(mix64(nodes) + np.uint64(seed)).view(np.int64)
    order = np.argsort(ranks)
    src, dst = np.argsort(order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return pa.record_batch(
        {
            "node": nodes[order],
            "centre": nodes[order[parent]],
            "rank": ranks[order[parent]],
        }
    )


def _contract_partition(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield contract_to_stars(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            ),
            seed,
        )

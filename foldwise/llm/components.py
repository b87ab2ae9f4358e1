"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_vector
from foldwise.llm.batches import Batches, map_batches
from foldwise.llm.frames import salted_join, materialize

EDGES_PER_TASK = 500_000
STAR_SCHEMA = "node long, root long"


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return nodes, nodes[parent]


def _contract_partition(batches: Batches) -> Batches:
    if buffered := list(batches):
        edges = pa.Table.from_batches(buffered)
        yield pa.record_batch(
            list(contract_to_stars(to_vector(edges["node"]), to_vector(edges["root"]))),
            ["node", "root"],
        )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component_id``, the smallest node reachable from it.

    ``edges`` is a materialized table of ``node`` and ``root``, as produced per task by :func:`contract_to_stars`.
    A node therefore appears in ``node`` once per task that processed it, regardless of its degree. Each iteration
    repartitions the edges by node, contracts each partition to stars, and reattaches each star to its root's
    smallest root, which halves long paths. Iteration stops when all partitions agree on every node's root.
    No task has to hold an entire component.
    """
    n_partitions = edges.count() // links_per_task + 1
    edges = edges.select("node", "root")
    while True:
        forest = materialize(
            map_batches(
                edges.repartition(n_partitions, "node"),
                _contract_partition,
                STAR_SCHEMA,
            )
        )
        has_conflict = (F.min("root") != F.max("root")).alias("disputed")
        labels = materialize(
            forest.groupBy("node").agg(
                F.min("root").alias("component_id"), has_conflict
            )
        )
        if not labels.filter("disputed").count():
            return labels.drop("disputed")
        relabelled = salted_join(
            forest, labels.select(F.col("node").alias("root"), "component_id"), "root"
        )
        edges = relabelled.select("node", F.col("component_id").alias("root"))

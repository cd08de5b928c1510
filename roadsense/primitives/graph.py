"""Connected components and resolution of pointer chains of any length."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join
from roadsense.sources.scratch import materialize

# About 100 MB of task memory.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, nearby: Sequence[str] = (), edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a representative node.

    Each iteration splits the edges into range partitions of bounded size, finds the local components of each
    partition, and contracts each into a single node. Components contained in one partition are resolved
    immediately. The rest of the graph shrinks by a constant factor per iteration, because representatives are
    chosen by hash (randomized contraction: Bögeholz, Brand and Todor, 2020). A large component is never loaded
    into a single task.

    Args:
        edges: undirected edges between the non-null 64-bit node ids ``src`` and ``dst``.
        nearby: range-partitioning columns that tend to co-locate connected edges. They only reduce the number
            of iterations.
    """
    labels_by_iteration: list[DataFrame] = []
    while True:
        edges = materialize(edges)
        seed = len(labels_by_iteration)
        num_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        partitioned = (
            edges.repartitionByRange(num_tasks, *nearby, "src", "dst")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        components = materialize(_merge_within_partitions(partitioned, seed))
        if num_tasks == 1:
            break
        representative_expr = (
            f"min_by(component, xxhash64(component, {seed})) AS component"
        )
        labels_by_iteration.append(
            materialize(aggregate(components, ["node"], representative_expr))
        )
        edges = _contract_edges(components, labels_by_iteration[-1])
        nearby = ()

    for labels in reversed(labels_by_iteration):
        final_labels = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined = skew_safe_join(labels, final_labels, ["component"], "left")
        components = materialize(
            joined.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return components


def resolve_chains(edges: DataFrame) -> DataFrame:
    """For each edge from ``id`` to ``next_id``, add its chain's ``final_id`` and the number of ``hops`` to it.

    Uses pointer jumping, which doubles the distance covered in each iteration. The edges must be acyclic.
    """
    chains = materialize(
        edges.selectExpr("id", "next_id", "next_id AS final_id", "1 AS hops")
    )
    max_hops = 1
    while not chains.filter(f"hops = {max_hops}").isEmpty():
        successors = chains.selectExpr(
            "id AS final_id", "final_id AS further_id", "hops AS further_hops"
        )
        extended_chains = skew_safe_join(
            chains, successors, ["final_id"], "left"
        ).selectExpr(
            "id",
            "next_id",
            "coalesce(further_id, final_id) AS final_id",
            "hops + coalesce(further_hops, 0) AS hops",
        )
        chains = materialize(extended_chains)
        max_hops = 2 * max_hops
    return chains


def _contract_edges(local_labels: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the contracted graph's edges, linking the different representatives that tasks chose for a node."""
    # A node has at most one row per task here, but all of a task's nodes may share a component, so that key can skew.
    links = (
        local_labels.join(labels.selectExpr("node", "component AS a"), "node")
        .select("a", "component")
        .distinct()
    )
    endpoints = skew_safe_join(
        links, labels.selectExpr("node AS component", "component AS b"), ["component"]
    )
    return (
        endpoints.filter("a != b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each partition's edges. A component's representative is its node with the smallest hash."""

    def union_find(batches):
        batches = list(batches)
        if not batches:
            return
        src, dst, src_hash, dst_hash = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.concatenate([src_hash, dst_hash])[first_indices], kind="stable"
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    hashed = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64(src, {seed}) AS src_hash",
        f"xxhash64(dst, {seed}) AS dst_hash",
    )
    return hashed.mapInArrow(union_find, "node BIGINT, component BIGINT")

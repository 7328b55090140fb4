"""Connected components computed with a distributed union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.documents import num_partitions_for
from pricing_lake.sources.scratch import TempWorkspace

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 1_000_000


def union_find(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node in ``range(n_nodes)`` to the smallest node reachable over edges ``(a, b)``."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a forest with the same connected components."""
    if len(a) < 2:
        return a, b
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = nodes[union_find(endpoints[: len(a)], endpoints[len(a) :], len(nodes))]
    return roots[roots != nodes], nodes[roots != nodes]


def connected_components(
    links: DataFrame, workspace: TempWorkspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with a representative node, ``component``.

    Edges are hash-partitioned on both endpoints, so high-degree nodes do not cause skew. Each task
    runs union-find on its partition, and each node takes the lowest-ranked root found by any task
    as its parent. This repeats on the edges between roots until they fit in one task. Ranks are
    re-randomised at every level, so even a path graph shrinks by a constant factor each time.
    """
    levels = []
    while True:
        links = workspace.store(links.select("a", "b").filter("a != b").distinct())
        n_tasks = num_partitions_for(links.count(), edges_per_task)
        seed = F.lit(len(levels))
        local_roots = workspace.store(
            links.withColumns(
                {f"{endpoint}_rank": F.xxhash64(seed, endpoint) for endpoint in "ab"}
            )
            .withColumn("share", F.pmod(F.xxhash64(seed, "a", "b"), F.lit(n_tasks)))
            .groupBy("share")
            .applyInArrow(_find_partition_roots, "node long, root long, rank long")
        )
        if n_tasks == 1:
            break
        best_roots = local_roots.groupBy("node").agg(
            F.min_by("root", "rank").alias("parent")
        )
        levels.append(workspace.store(best_roots))
        links = local_roots.join(levels[-1], "node").selectExpr(
            "parent AS a", "root AS b"
        )

    components = local_roots.select("node", F.col("root").alias("component"))
    for parents in reversed(levels):
        parent_components = components.withColumnRenamed("node", "parent")
        components = workspace.store(
            parents.join(parent_components, "parent", "left").select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return components


def _find_partition_roots(links: pa.Table) -> pa.Table:
    nodes = np.concatenate([links["a"], links["b"]])
    ranks, first, endpoints = np.unique(
        np.concatenate([links["a_rank"], links["b_rank"]]),
        return_index=True,
        return_inverse=True,
    )
    roots = union_find(endpoints[: len(links)], endpoints[len(links) :], len(ranks))
    return pa.table(
        {"node": nodes[first], "root": nodes[first[roots]], "rank": ranks[roots]}
    )

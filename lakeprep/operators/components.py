"""Connected components over an edge list with ``src`` and ``dst`` columns."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    inline,
    row_number,
    struct,
)

from lakeprep.storage import stage

# Number of Arrow batches a task processes at a time (two million edges by default).
_BATCHES_AT_ONCE = 200
_MIN_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` (a non-null 64-bit ID) with a representative of its ``component``.

    Each iteration contracts the graph: every task finds the local components of its edges, and
    local components that share a node are linked to form the next graph. Representatives are chosen
    pseudo-randomly, so even a long chain converges in O(log n) iterations. High-degree nodes are
    split across tasks, and each iteration is staged to shared storage.
    """
    levels = []
    partitioned = _partition_edges_by_node(edges)
    while True:
        local_components = stage(
            _find_local_components(partitioned, seed=len(levels)), "graph_pieces"
        )
        levels.append(local_components.where("is_first").select("node", "component"))
        links = local_components.where(col("piece") != col("component"))
        if not (n_links := links.count()):
            break
        edges = links.select("piece", "component").distinct().toDF("src", "dst")
        partitioned = _partition_edges_by_node(edges).coalesce(
            1 + n_links // _MIN_EDGES_PER_TASK
        )
    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return stage(labels, "components") if levels else labels


def _partition_edges_by_node(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions and rebalance the partitions by ``src``."""
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reverse))).hint(
        "rebalance", "src"
    )


def _find_local_components(partitioned_edges: DataFrame, seed: int) -> DataFrame:
    """Label nodes within each partition, with each node's minimum local label as ``component``."""
    sorted_edges = partitioned_edges.sortWithinPartitions("src")
    local_components = sorted_edges.mapInPandas(
        _make_union_find(seed), "node bigint, piece bigint"
    )
    by_node = Window.partitionBy("node").orderBy("piece")
    return local_components.withColumns(
        {
            "component": first("piece").over(by_node),
            "is_first": row_number().over(by_node) == 1,
        }
    )


def _make_union_find(
    seed: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the per-task union-find as a closure, so executors do not need this package."""

    def union_find(batches: Iterable[pd.DataFrame]) -> pd.DataFrame:
        endpoints = np.concatenate([batch.to_numpy().ravel() for batch in batches])
        priorities = pd.util.hash_array(pd.util.hash_array(endpoints) + np.uint64(seed))
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        edges = ranks.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            edges = parent[edges]
        return pd.DataFrame({"node": nodes, "piece": nodes[parent]})

    return lambda batches: map(union_find, batched(batches, _BATCHES_AT_ONCE))

"""Connected components and forest roots, computed in O(log n) iterations for a graph of size n.

Each iteration is materialized to shared storage to truncate lineage, so a lost executor costs at most one iteration.
"""

from collections.abc import Callable, Iterator
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from epiframe.operators.skew import salted_lookup_join
from epiframe.sources.workspace import materialize

# With Arrow's default of 10,000 rows per batch, a task holds two million edges in memory at a time.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by an arbitrary member node.

    In each iteration, tasks contract the components within their own partition to a leader chosen by a reseeded
    hash. If tasks assign different leaders to a node, those leaders are connected in the next, smaller graph.

    Any partitioning of the edges is valid. The first iteration uses the input partitioning, which reduces a
    high-degree node to one row per task before any shuffle. Later iterations partition edges by node, so on average
    at most three quarters of the nodes become leaders, while still allowing Spark to split skewed partitions.

    Args:
        edges: Two non-null columns of the same type that hold the endpoints of each edge.
    """
    node_type = edges.dtypes[0][1]
    label_stack = []
    for seed in count():
        local_labels = materialize(
            edges.mapInPandas(
                _make_local_component_finder(seed),
                f"node {node_type}, leader {node_type}",
            )
        )
        labels = local_labels.groupBy("node").agg(F.min("leader").alias("component"))
        label_stack.append(labels)
        conflicts = local_labels.join(labels, "node").where(
            col("leader") != col("component")
        )
        contracted_edges = materialize(
            conflicts.select("leader", "component").distinct()
        )
        if contracted_edges.isEmpty():
            break
        symmetric_edges = contracted_edges.union(
            contracted_edges.select("component", "leader")
        )
        edges = symmetric_edges.hint("rebalance", "leader").sortWithinPartitions(
            "leader"
        )

    labels = label_stack.pop()
    while label_stack:
        label_map = materialize(labels).toDF("component", "merged_into")
        relabelled = salted_lookup_join(
            materialize(label_stack.pop()),
            label_map,
            "component",
            spread_by="node",
            how="left",
        )
        labels = relabelled.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return materialize(labels)


def _make_local_component_finder(
    seed: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function. Closures are pickled by value, so executors do not need this package."""

    def find_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            codes, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
            hash_order = np.argsort(
                pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
            )
            nodes = nodes[hash_order]
            edges = np.argsort(hash_order)[codes].reshape(-1, 2)
            leader = np.arange(len(nodes))
            while len(edges):
                np.minimum.at(leader, edges.max(axis=1), edges.min(axis=1))
                while not np.array_equal(leader, leader[leader]):
                    leader = leader[leader]
                edges = leader[edges]
                edges = edges[edges[:, 0] != edges[:, 1]]
            yield pd.DataFrame({"node": nodes, "leader": nodes[leader]})

    return find_leaders


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``node`` and the number of ``hops`` to reach it.

    Uses pointer jumping, which doubles the distance covered in each iteration.

    Args:
        forest: Two columns: a unique node and its parent or null. Parents must exist as nodes and form no cycles.
    """
    parent = col("parent")
    ancestors = forest.toDF("node", "parent").select(
        "node",
        coalesce(parent, "node").alias("root"),
        parent.isNotNull().cast("int").alias("hops"),
    )
    for max_hops in (2**exponent for exponent in range(1, 31)):
        ancestor_lookup = ancestors.toDF("root", "further_root", "further_hops")
        next_ancestors = salted_lookup_join(
            ancestors, ancestor_lookup, "root", spread_by="node"
        ).select(
            "node",
            col("further_root").alias("root"),
            (col("hops") + col("further_hops")).alias("hops"),
        )
        ancestors = materialize(next_ancestors)
        if ancestors.where(col("hops") == max_hops).isEmpty():
            return ancestors
    raise ValueError("The parents form a cycle")

"""Connected components of a graph given as an edge list with bigint columns `a` and `b`."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride.llm.frames import stored
from glucostride.operators.joins import join_to


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column with the representative node of each row's connected component.

    Uses randomized contraction: each iteration draws a new pseudo-random node order and merges
    every node into the minimum of itself and its neighbors. This shrinks any graph, including long
    chains, by a constant factor without ever collecting a node's adjacency list in one place.
    """
    df = df.withColumn("component", F.col(node_col))
    edges, iteration = stored(edges), 0
    while not edges.isEmpty():
        merges = stored(_find_merge_targets(edges, iteration))
        df = _apply_merges(df, "component", merges)
        contracted = _apply_merges(
            _apply_merges(edges, "a", merges), "b", merges
        ).filter(F.col("a") != F.col("b"))
        canonical = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = stored(canonical.distinct())
        iteration = iteration + 1
    return df


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a forest with the same components and at most one edge per node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return nodes[root[is_child]], nodes[is_child]


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each `node` that merges into a neighbor, with that neighbor as `target`."""
    a, b = (
        F.struct(F.xxhash64(F.lit(iteration), name), F.col(name).alias("id"))
        for name in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    targets = candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))
    return targets.filter(F.col("node") != F.col("target"))


def _apply_merges(df: DataFrame, node_col: str, merges: DataFrame) -> DataFrame:
    joined = join_to(df, merges.withColumnRenamed("node", node_col), [node_col])
    return joined.withColumn(node_col, F.coalesce("target", node_col)).drop("target")

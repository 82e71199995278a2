"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import checkpoint_and_free_shuffle
from martwright.runtime import attach_observation


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node.

    Tasks apply this to their local edges, so a dense cluster emits at most one edge per node.
    """
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's ``root``, given ``(node, parent)`` edges with ``parent < node``.

    Root nodes get no output row. Each iteration links a node's other parents to its smallest parent
    and repoints the node to its grandparent (pointer jumping), halving path lengths. It uses only
    partial aggregations and joins that Spark can split, so no task has to hold a whole component.
    """
    edges_df = checkpoint_and_free_shuffle(edges_df.select("node", "parent").distinct())
    while True:
        min_parents_df = checkpoint_and_free_shuffle(
            edges_df.groupBy("node").agg(F.min("parent").alias("own"))
        )
        joined_df = edges_df.join(min_parents_df, "node").join(
            min_parents_df.toDF("parent", "up"), "parent", "left"
        )
        min_parent = F.col("own")
        target = F.coalesce("up", "parent")
        source = F.when(F.col("parent") == min_parent, F.col("node")).otherwise(
            min_parent
        )
        relinked_df = joined_df.filter(source != target).select(
            F.greatest(source, target).alias("node"),
            F.least(source, target).alias("parent"),
            ((F.col("parent") != min_parent) | F.col("up").isNotNull()).alias("moved"),
        )
        deduped_df = relinked_df.groupBy("node", "parent").agg(
            F.bool_or("moved").alias("moved")
        )
        observed_df, observation = attach_observation(
            deduped_df, moves=F.count_if("moved")
        )
        edges_df = checkpoint_and_free_shuffle(observed_df.drop("moved"))
        if not observation.get["moves"]:
            return edges_df.withColumnRenamed("parent", "root")

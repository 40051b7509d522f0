"""Distributed connected components for graphs that may not fit on a single machine."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, isnotnull, when

from wagemill.llm.storage import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``links`` is an edge list with columns ``high`` and ``low``, where high > low. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until neither changes an edge. A chain of n
    nodes converges in about log n steps, and the edge count never grows.
    """
    links = workspace.store(links.distinct(), "links")
    is_large_star, unchanged_steps = False, 0
    while unchanged_steps < 2:
        min_neighbors_df = links.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("lowest")
        )
        star_step = _large_star if is_large_star else _small_star
        relinked_df = star_step(links, workspace.store(min_neighbors_df, "lowest"))
        observation = Observation()
        links = workspace.store(
            relinked_df.groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .drop("moved"),
            "links",
        )
        unchanged_steps = 0 if observation.get["moved"] else unchanged_steps + 1
        is_large_star = not is_large_star
    return links.toDF("node", "root")


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbor, if smaller."""
    return links.join(lowest, col("low") == col("node"), "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    is_moved = col("low") != col("lowest")
    return links.join(lowest, col("high") == col("node")).select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_moved.alias("moved"),
    )


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one (node, root) edge per non-root node, preserving components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]

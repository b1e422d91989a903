"""In-memory and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct, when

from basketloom.operators.joins import join_lookup
from basketloom.operators.partitioning import task_count
from basketloom.sources.scratch import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left[i]`` and ``right[i]`` and return each element's root, the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node in ``edges`` except the smallest of each component.

    ``edges`` is a materialized DataFrame of ``node, root`` pairs with ``root < node``. Large-star and
    small-star steps (Kiveris et al. 2014) alternate until the edges form stars. The number of
    iterations is roughly logarithmic in the size of the largest component. Neighbours are only
    aggregated, never collected into lists, and every iteration is materialized.
    """
    n_partitions = task_count(edges)
    while True:
        adjacency = edges.select(
            inline(array(_edge_struct("node", "root"), _edge_struct("root", "node")))
        )
        neighbour_stats = adjacency.groupBy("centre").agg(
            F.min("other").alias("smallest"),
            count("*").alias("degree"),
            F.max("other").alias("largest"),
        )
        non_roots = materialize(
            neighbour_stats.filter("smallest < centre").coalesce(n_partitions),
            "neighbours",
        )
        if non_roots.filter("smallest < largest").isEmpty():
            return non_roots.select(
                col("centre").alias("node"), col("smallest").alias("root")
            )
        parent_lookup = non_roots.select(
            col("centre").alias("root"), "smallest", "degree"
        )
        large_star_edges = join_lookup(
            edges, parent_lookup, "root", "left", frequency="degree"
        )
        large_star_edges = large_star_edges.select(
            "node", coalesce("smallest", "root").alias("root")
        )
        edges = materialize(
            _small_star(large_star_edges, n_partitions)
            .distinct()
            .coalesce(n_partitions),
            "links",
        )


def _edge_struct(src_column: str, dst_column: str) -> Column:
    return struct(col(src_column).alias("centre"), col(dst_column).alias("other"))


def _small_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("smallest"), count("*").alias("degree")
    )
    joined = join_lookup(
        edges,
        materialize(min_neighbours.coalesce(n_partitions), "smallest"),
        "node",
        frequency="degree",
    )
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("smallest").alias("root"))

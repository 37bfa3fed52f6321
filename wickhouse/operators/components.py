"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Its
number of iterations grows with the logarithm of the graph's size, not with its diameter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.storage.scratch import materialize


def _with_smallest_neighbour(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    # Aggregate and join back instead of using a window, so a high-degree node's edges can be
    # split across tasks.
    min_neighbours = edges.groupBy(*group_keys, "node").agg(
        F.min("other").alias("smallest")
    )
    return edges.join(min_neighbours, [*group_keys, "node"]).withColumn(
        "smallest", F.least("smallest", "node")
    )


def _symmetrize_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    forward = F.struct("node", "other")
    backward = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(*group_keys, F.inline(F.array(forward, backward)))


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    neighbours = _with_smallest_neighbour(
        _symmetrize_edges(edges, group_keys), group_keys
    )
    larger_neighbours = neighbours.filter(F.col("other") > F.col("node"))
    return larger_neighbours.select(
        *group_keys, F.col("other").alias("node"), F.col("smallest").alias("other")
    )


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    star_edges = _with_smallest_neighbour(edges, group_keys).select(
        *group_keys,
        F.explode(F.array("node", "other")).alias("node"),
        F.col("smallest").alias("other")
    )
    return star_edges.filter(F.col("node") != F.col("other")).distinct()


def _is_forest_of_stars(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges, group_keys)
        .groupBy(*group_keys, "node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    Each edge links ``node`` to ``other``, and each ``group_keys`` group is a separate graph.
    Isolated nodes and the smallest node of each component are omitted from the result.
    """
    larger = F.greatest("node", "other")
    smaller = F.least("node", "other")
    edges = edges.filter(F.col("node") != F.col("other"))
    edges = edges.select(
        *group_keys, larger.alias("node"), smaller.alias("other")
    ).distinct()
    while not _is_forest_of_stars(edges, group_keys):
        edges = materialize(
            _small_star(_large_star(edges, group_keys), group_keys), "component-edges"
        )
    return edges.withColumnRenamed("other", "component")

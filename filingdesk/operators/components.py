"""Connected components by alternating star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.workspace import materialize_table


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Args:
        input_edges: Undirected edges between columns ``a`` and ``b``, of any orderable type.
            Self-loops and edges with a null endpoint are ignored.

    Returns:
        One row per non-root node that has an edge.
    """
    edges = materialize_table(
        input_edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_table(_merge_roots(_compress_paths(edges)))
    return edges


def _find_min_roots(edges: DataFrame) -> DataFrame:
    # AQE splits a skewed join key only if both sides read a shuffle, which rebalancing ensures.
    return edges.groupBy("node").agg(F.min("root").alias("lowest")).hint("rebalance")


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    min_roots = _find_min_roots(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest root and attach its other roots to that root."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(_find_min_roots(edges), "node")
        .select(node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    nodes = edges.select(F.posexplode(F.array("node", "root")).alias("position", "end"))
    degrees = nodes.groupBy("end").agg(
        F.count("*").alias("uses"), F.min("position").alias("position")
    )
    return degrees.filter((F.col("position") == 0) & (F.col("uses") > 1)).isEmpty()

"""Iterative graph algorithms: PageRank and breadth-first search."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.workspace import materialize

EDGES_PER_SHARD = 50_000
_STEPS_PER_CHECKPOINT = 5
_LEVELS_PER_CHECKPOINT = 64


class Graph:
    """A graph with pre-partitioned edges, so each iteration shuffles only per-node values.

    The edges of a high-degree node are sharded, and its value is replicated to each shard. Use the
    graph as a context manager to release its cache. Cached partitions are recomputed if an
    executor is lost.

    Args:
        edges: Distinct pairs of ``node`` and ``neighbour``, with each edge in both directions.
    """

    def __init__(self, edges: DataFrame, shard_size: int = EDGES_PER_SHARD):
        self.nodes = materialize(
            edges.groupBy("node").agg(F.count("*").alias("degree"))
        )
        self.node_count, hub_count = self.nodes.agg(
            F.count("*"), F.count_if(F.col("degree") > shard_size)
        ).first()
        self._shards = F.ceil(F.col("degree") / shard_size)
        self._keys = ["node", "shard"] if hub_count else ["node"]
        self._edges = (
            edges.join(self.nodes, "node")
            .join(self.nodes.toDF("neighbour", "neighbour_degree"), "neighbour")
            .withColumn("shard", F.pmod(F.xxhash64("neighbour"), self._shards))
            .select(*self._keys, "neighbour", "neighbour_degree")
            .repartition(*self._keys)
        )

    def __enter__(self) -> Self:
        self._edges.persist()
        return self

    def __exit__(self, *failure: object) -> None:
        self._edges.unpersist()

    def gather(self, values: DataFrame, aggregate: Column) -> DataFrame:
        """Send ``values`` along the edges and apply ``aggregate`` to each node's incoming messages.

        Both the input and the result have one row per ``node``, including its ``degree``.
        """
        if "shard" in self._keys:
            values = values.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), self._shards - 1))
            )
        return (
            self._edges.join(values.hint("shuffle_hash"), self._keys)
            .groupBy(F.col("neighbour").alias("node"))
            .agg(F.max("neighbour_degree").alias("degree"), aggregate)
        )


def page_rank(graph: Graph, steps: int, damping: float) -> DataFrame:
    """Return each ``node``'s ``degree`` and PageRank ``score`` after exactly ``steps`` updates."""
    uniform_score = 1 / max(graph.node_count, 1)
    score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") / F.col("degree")
    )
    scores = graph.nodes.withColumn("score", F.lit(uniform_score))
    for step in range(1, steps + 1):
        scores = graph.gather(scores, score.alias("score"))
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            scores = materialize(scores)
    return scores


def same_side_distances(graph: Graph, sources: DataFrame) -> DataFrame:
    """Run a full breadth-first search of a bipartite graph from ``sources``, two edges per hop.

    Returns:
        Each reachable ``node`` on the same side as the sources, with its distance as ``hops`` and
        its smallest shortest-path predecessor as ``via``.
    """
    source_nodes = graph.nodes.join(sources, "node", "left_semi")
    prev_frontier = frontier = materialize(
        source_nodes.withColumn("via", F.nullif("node", "node"))
    )
    distances = frontier.withColumn("hops", F.lit(0))
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        opposite = graph.gather(
            frontier.withColumn("via", F.col("node")), F.min("via").alias("via")
        )
        candidates = graph.gather(opposite, F.min("via").alias("via"))
        # A hop can only revisit nodes in the current or previous frontier.
        seen = frontier.unionByName(prev_frontier)
        prev_frontier = frontier
        frontier = materialize(candidates.join(seen, "node", "left_anti"))
        distances = distances.unionByName(frontier.withColumn("hops", F.lit(hops)))
        if hops % _LEVELS_PER_CHECKPOINT == 0:
            distances = materialize(distances)
    return distances.select("node", "hops", "via")

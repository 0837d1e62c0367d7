"""Community detection by greedy modularity maximization with parallel merges.

The gain from merging two communities is the edge weight between them minus the expected weight
under the null model (Clauset, Newman and Moore, "Finding community structure in very large
networks", 2004). In each iteration, every community selects its highest-gain neighbour and the
resulting stars are contracted. A large fraction of communities merges each time, so it takes few
iterations until no merge has a positive gain.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.operators.joins import lookup_join
from filingdesk.workspace import materialize_table


def find_communities(graph: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``node`` to a connected ``community``, labelled with one of its nodes.

    Args:
        graph: Materialized edge list of ``node``, ``neighbour`` and an integer ``weight``, with
            each edge in both directions.
        resolution: Multiplier for the expected weight. Lower values give larger communities.
    """
    assignments = graph.select("node", F.col("node").alias("community")).distinct()
    null_scale = resolution / (graph.agg(F.sum("weight")).first()[0] or 1)
    for step in count():
        merges = materialize_table(
            _merges(_find_best_merges(graph, null_scale), null_scale, step)
        )
        if merges.isEmpty():
            return assignments
        graph = materialize_table(_contract_graph(graph, merges))
        assignments = _relabel_nodes(assignments, "community", merges)


def _find_best_merges(graph: DataFrame, chance: float) -> DataFrame:
    """Return each ``node``'s ``volume``, best merge target (``favourite``) and ``gain``, if > 0."""
    volumes = graph.groupBy("node").agg(F.sum("weight").cast("double").alias("volume"))
    # AQE splits a skewed join key only if both sides read a shuffle, which rebalancing ensures.
    volumes = volumes.hint("rebalance")
    gain = F.col("weight") - F.col("volume") * F.col("neighbour_volume") * chance
    # The tie-breaker is symmetric, so both endpoints always select a locally best edge.
    tie_breaker = F.xxhash64(
        F.least("node", "neighbour"), F.greatest("node", "neighbour")
    )
    best_neighbour = F.max_by("neighbour", F.struct(gain, tie_breaker)).alias(
        "favourite"
    )
    return materialize_table(
        graph.join(volumes, "node")
        .join(volumes.toDF("neighbour", "neighbour_volume"), "neighbour")
        .filter((F.col("node") != F.col("neighbour")) & (gain > 0))
        .groupBy("node", "volume")
        .agg(best_neighbour, F.max(gain).alias("gain"))
    )


def _merges(favourites: DataFrame, chance: float, seed: int) -> DataFrame:
    """Select this iteration's merges, mapping each source ``group`` to its ``merged`` label.

    A community merges only into a higher-ranked target that is not itself a merge source. Rank is
    the number of communities that selected it, followed by a hash, which breaks up merge chains.
    """
    votes = favourites.select("node", F.lit(0)).union(
        favourites.select("favourite", F.lit(1))
    )
    rank = F.struct(F.sum("vote"), F.xxhash64("node", F.lit(seed)), "node").alias(
        "rank"
    )
    ranks = votes.toDF("node", "vote").groupBy("node").agg(rank).hint("rebalance")
    candidates = materialize_table(
        favourites.join(ranks, "node")
        .join(ranks.toDF("favourite", "favourite_rank"), "favourite")
        .filter(F.col("rank") < F.col("favourite_rank"))
        .select(*favourites.columns)
    )
    sources = candidates.join(
        candidates.select("node").toDF("favourite"), "favourite", "left_anti"
    )
    star_stats = sources.groupBy("favourite").agg(
        F.sum("volume").alias("star_volume"),
        F.max(F.struct("gain", "node")).alias("best"),
    )
    # Sources with the same target also merge with each other, which incurs a penalty. Always accept
    # the highest-gain source; accept the others only if their gain exceeds the penalty.
    penalty = F.col("volume") * (F.col("star_volume") - F.col("volume")) * chance / 2
    return (
        lookup_join(sources, star_stats, ["favourite"])
        .filter((F.col("gain") > penalty) | (F.col("node") == F.col("best.node")))
        .select(F.col("node").alias("group"), F.col("favourite").alias("merged"))
    )


def _contract_graph(graph: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = _relabel_nodes(
        _relabel_nodes(graph, "node", merges), "neighbour", merges
    )
    return relabelled.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _relabel_nodes(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    return (
        rows.join(merges.withColumnRenamed("group", column), column, "left")
        .withColumn(column, F.coalesce("merged", column))
        .select(*rows.columns)
    )

"""Graph analytics: connected components, communities, centrality and shortest paths.

The graph is bipartite, with both insiders and companies as nodes, so a fund that trades a million
companies adds a million edges rather than one per company pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.trades import is_attributed
from filingdesk.operators.communities import find_communities
from filingdesk.operators.components import component_roots
from filingdesk.operators.joins import lookup_join
from filingdesk.operators.walks import Graph, page_rank, same_side_distances
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize, materialize_table

# Insider nodes double a community's volume, so halve the resolution to compensate.
_RESOLUTION = 0.5

# Node IDs are "<kind>:<name>" so an owner and a ticker with the same name do not collide.
_SEPARATOR = ":"


def build_affiliations(trades: DataFrame) -> DataFrame:
    """Return the distinct ticker-owner pairs with their trade counts in ``trades``."""
    grouped = trades.filter(is_attributed()).groupBy("ticker", "owner")
    return materialize(grouped.agg(F.count("*").alias("trades")))


def find_company_components(trades: DataFrame) -> DataFrame:
    """Return each ticker's connected component, with the component's ticker and owner counts.

    Each component is identified by its lexicographically smallest ticker.
    """
    pairs = build_affiliations(trades)
    anchors = materialize(pairs.groupBy("owner").agg(F.min("ticker").alias("anchor")))
    roots = component_roots(
        pairs.join(anchors, "owner").select("ticker", "anchor").toDF("a", "b")
    )
    # Each owner belongs to exactly one component, so count it once, at its anchor ticker.
    tickers = materialize(
        pairs.select("ticker", F.lit(0).alias("anchored"))
        .union(anchors.select("anchor", F.lit(1)))
        .groupBy("ticker")
        .agg(F.sum("anchored").alias("anchored"))
        .join(roots.toDF("ticker", "root"), "ticker", "left")
        .withColumn("component", F.coalesce("root", "ticker"))
    )
    sizes = tickers.groupBy("component").agg(
        F.count("*").alias("component_tickers"),
        F.sum("anchored").alias("component_owners"),
    )
    return lookup_join(tickers, sizes, ["component"]).select("ticker", *sizes.columns)


def detect_company_communities(trades: DataFrame) -> DataFrame:
    """Assign each ticker to a community, identified by its lexicographically smallest ticker.

    Only insiders of multiple companies create links, so a company with none forms a singleton.
    ``ties`` is the number of other companies per insider, summed over the company's insiders.
    ``cohesion`` is the fraction of those ties that fall within the company's community.
    """
    pairs = build_affiliations(trades)
    owner_weights = pairs.groupBy("owner").agg((F.count("*") - 1).alias("weight"))
    shared_pairs = materialize_table(
        lookup_join(pairs, owner_weights.filter(F.col("weight") > 0), ["owner"])
    )
    labels = find_communities(_edges(shared_pairs, "weight"), _RESOLUTION).toDF(
        "node", "group"
    )
    labeled_pairs = materialize_table(
        shared_pairs.withColumn("node", _node_id("ticker")).join(labels, "node")
    )
    internal_ties = labeled_pairs.groupBy("owner", "group").agg(
        (F.count("*") - 1).alias("inside")
    )
    ticker_stats = materialize(
        lookup_join(labeled_pairs, internal_ties, ["owner", "group"])
        .groupBy("ticker", "group")
        .agg(
            F.sum("weight").alias("ties"),
            (F.sum("inside") / F.sum("weight")).alias("cohesion"),
        )
    )
    communities = ticker_stats.groupBy("group").agg(
        F.min("ticker").alias("community"), F.count("*").alias("community_tickers")
    )
    return (
        pairs.select("ticker")
        .distinct()
        .join(lookup_join(ticker_stats, communities, ["group"]), "ticker", "left")
        .withColumn("community", F.coalesce("community", "ticker"))
        .fillna({"community_tickers": 1, "ties": 0})
        .select("ticker", "community", "community_tickers", "ties", "cohesion")
    )


def compute_pagerank(
    trades: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every insider and company. Edges are not weighted by trade count."""
    with Graph(_edges(build_affiliations(trades))) as graph:
        scores = page_rank(graph, iterations, damping)
    return scores.select(
        _node_kind("node").alias("node_kind"),
        _node_name("node").alias("node"),
        "degree",
        "score",
    )


def compute_company_distances(
    trades: DataFrame, source: str | None = None
) -> DataFrame:
    """Compute each ticker's distance in ``hops`` from ``source``, or null if unreachable.

    ``source`` defaults to the most traded ticker.
    """
    pairs = build_affiliations(trades)
    tickers = pairs.groupBy("ticker").agg(F.sum("trades").alias("trades"))
    if source is None:
        source_df = tickers.orderBy(F.desc("trades"), "ticker").limit(1)
    else:
        source_df = tickers.filter(F.col("ticker") == source)
    with Graph(_edges(pairs)) as graph:
        distances = same_side_distances(
            graph, source_df.select(_node_id("ticker").alias("node"))
        )
    paths = distances.select(
        _node_name("node").alias("ticker"),
        "hops",
        _node_name("via").alias("via_ticker"),
    )
    return tickers.select("ticker").join(paths, "ticker", "left")


def _edges(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    ticker = _node_id("ticker")
    owner = _node_id("owner")
    bidirectional_edges = pairs.select(ticker, owner, *extra_cols).union(
        pairs.select(owner, ticker, *extra_cols)
    )
    return bidirectional_edges.toDF("node", "neighbour", *extra_cols)


def _node_id(kind: str) -> Column:
    return F.concat(F.lit(kind + _SEPARATOR), F.col(kind))


def _node_kind(node: str) -> Column:
    return F.substring_index(node, _SEPARATOR, 1)


def _node_name(node: str) -> Column:
    return F.substr(node, F.instr(node, _SEPARATOR) + 1)


def insider_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of companies connected directly or indirectly through shared insiders."""
    return find_company_components(read_trades(spark, data_dir))


def insider_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of companies that share insiders."""
    return detect_company_communities(read_trades(spark, data_dir))


def insider_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each insider and company in the trading network."""
    return compute_pagerank(read_trades(spark, data_dir))


def interlock_distance(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compute the number of shared-insider hops from a source company to every company."""
    return compute_company_distances(read_trades(spark, data_dir), source)

"""Exact set overlap joins that avoid generating all pairs for high-frequency elements.

Both operators take distinct rows of ``item`` and ``element``; an item is the set of its elements.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.operators.joins import lookup_join
from filingdesk.operators.ranking import top_k
from filingdesk.operators.slices import with_running_total
from filingdesk.workspace import materialize, materialize_table

ITEMS_PER_TILE = 1_000

_PAIR_COLUMNS = ["item", "other"]


def shared_elements(members: DataFrame, tile_size: int = ITEMS_PER_TILE) -> DataFrame:
    """Return each shared ``element`` of the pairs ``item`` < ``other`` that share at least two.

    Two items and two shared elements form a 4-cycle. Each cycle is found from its highest-degree
    vertex via two-edge paths to lower-degree vertices (Chiba and Nishizeki, "Arboricity and
    Subgraph Listing Algorithms", 1985). The cost per input row is therefore the smaller of its set
    size and element frequency, and a group is expanded into pairs only if every pair is a result.
    """
    # Encode potentially wide values as integer IDs: even for items, odd for elements.
    items = _encode_vertices(members, "item", 0)
    elements = _encode_vertices(members, "element", 1)
    edges = materialize_table(
        members.join(items.toDF("item", "a"), "item")
        .join(elements.toDF("element", "b"), "element")
        .select("a", "b")
    )
    cycles = materialize(
        _filter_shared_elements(materialize_table(_find_wedges(edges, tile_size)))
    )
    ends = F.col("element")
    is_item_pair = ends[0] % 2 == 0
    direct_pairs = cycles.filter(is_item_pair).select(
        F.array_min(ends), F.array_max(ends), "item"
    )
    item_groups = cycles.filter(~is_item_pair)
    expanded_pairs = (
        _tiled_join(
            item_groups, item_groups.withColumnRenamed("item", "other"), tile_size
        )
        .filter(F.col("item") < F.col("other"))
        .select(*_PAIR_COLUMNS, F.explode(ends))
    )
    item_lookup = items.select("corner.code", "item")
    return (
        direct_pairs.union(expanded_pairs)
        .toDF("a", "b", "code")
        .distinct()
        .join(item_lookup.toDF("a", "item"), "a")
        .join(item_lookup.toDF("b", "other"), "b")
        .join(elements.select("corner.code", "element"), "code")
        .select(
            F.least(*_PAIR_COLUMNS).alias("item"),
            F.greatest(*_PAIR_COLUMNS).alias("other"),
            "element",
        )
    )


def top_overlaps(
    members: DataFrame, k: int, tile_size: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return each item's top ``k`` matches by ``shared`` element count, with their ``rank``.

    Ties are broken by name. Each item's elements are sorted by descending frequency. Items with
    the same prefix up to an element are equivalent for any match that shares no rarer element with
    them, so only the first ``k + 1`` are kept as candidates for that element. An element in
    millions of items thus yields only a few candidates. Every true top-k match is still found via
    the pair's rarest shared element, and the pruned elements are then counted by lookup.
    """
    shared = materialize(_filter_shared_elements(members))
    # A running sum of 88-bit hashes fingerprints a prefix of any length.
    digest = F.xxhash64("element").cast("decimal(20, 0)") * (1 << 24) + F.hash(
        "element"
    )
    frequent = shared.filter(F.col("crowd") > k + 1).withColumn(
        "rarity", -F.col("crowd")
    )
    prefixes = with_running_total(
        frequent, ["item"], ["rarity", "element"], digest
    ).select("item", "element", F.col("running_total").alias("path"))
    retained = top_k(prefixes, ["element", "path"], ["item"], k + 1)
    pruned = materialize(
        prefixes.join(retained, ["item", "element"], "left_anti").drop("path")
    )

    candidates = shared.join(pruned, ["item", "element"], "left_anti")
    pairs = materialize(
        _tiled_join(shared, candidates.withColumnRenamed("item", "other"), tile_size)
        .filter(F.col("item") != F.col("other"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )
    pruned_matches = (
        pairs.join(pruned.withColumnRenamed("item", "other"), "other")
        .join(shared, ["item", "element"], "left_semi")
        .select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
    )
    totals = (
        pairs.unionByName(pruned_matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    return top_k(totals, ["item"], [F.desc("shared"), "other"], k)


def _filter_shared_elements(members: DataFrame) -> DataFrame:
    """Keep rows whose element occurs in multiple items, adding its frequency as ``crowd``."""
    frequencies = members.groupBy("element").agg(F.count("*").alias("crowd"))
    return lookup_join(members, frequencies.filter(F.col("crowd") > 1), ["element"])


def _encode_vertices(members: DataFrame, side: str, parity: int) -> DataFrame:
    """Encode each vertex on ``side`` with degree > 1 as a ``corner`` struct of degree and ID."""
    vertex_id = (F.monotonically_increasing_id() * 2 + parity).alias("code")
    degrees = (
        members.groupBy(side)
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > 1)
    )
    return materialize_table(
        degrees.select(side, F.struct("degree", vertex_id).alias("corner"))
    )


def _find_wedges(edges: DataFrame, tile_size: int) -> DataFrame:
    """Find two-edge paths that start at their highest-degree vertex.

    The middle vertex is returned as ``item`` and the endpoints as ``element``.
    """
    adjacency = edges.union(edges.select("b", "a")).select(
        F.col("a").alias("element"),
        F.col("a.degree").alias("crowd"),
        F.col("b").alias("item"),
    )
    starts = adjacency.filter(F.col("item") > F.col("element")).withColumnRenamed(
        "item", "other"
    )
    return (
        _tiled_join(adjacency, starts, tile_size)
        .filter(F.col("item") < F.col("other"))
        .select("element.code", F.array("other.code", "item.code"))
        .toDF("item", "element")
    )


def _tiled_join(items: DataFrame, others: DataFrame, tile_size: int) -> DataFrame:
    """Join on ``element``, salting the key to spread high-frequency elements across tasks."""
    num_tiles = F.ceil(F.col("crowd") / tile_size)
    salted = items.withColumn("tile", F.pmod(F.xxhash64("item"), num_tiles))
    replicated = others.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return salted.join(replicated.drop("crowd"), ["element", "tile"])

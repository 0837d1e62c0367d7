"""Tests comparing generic operators with brute-force results on skewed inputs."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingdesk.operators import communities, overlap
from filingdesk.operators.communities import find_communities
from filingdesk.operators.components import component_roots
from filingdesk.operators.copies import repeat_rows
from filingdesk.operators.overlap import shared_elements, top_overlaps
from filingdesk.operators.slices import range_partition_groups, with_running_total
from filingdesk.operators.walks import Graph, page_rank, same_side_distances
from tests.support import by_hand
from tests.support.compare import to_sorted_tuples


def table(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), names=columns)
    )


def make_bidirectional_edges(spark, edges):
    return table(spark, [*edges, *((b, a) for a, b in edges)], "node", "neighbour")


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(3)
    weights = [1 / (element + 1) for element in range(40)]
    return {
        item: set(rng.choices(range(40), weights, k=rng.choice([1, 2, 3, 5, 20])))
        for item in range(80)
    }


@pytest.fixture
def members(spark, sets):
    return table(
        spark, [(item, e) for item in sets for e in sets[item]], "item", "element"
    )


@pytest.mark.usefixtures("spread_out")
def test_running_totals_span_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.randint(-5, 9) for _ in range(n)]
        for key, n in [(1, 3), (2, 900), (3, 1)]
    }
    rows = [
        (key, *entry) for key, amounts in groups.items() for entry in enumerate(amounts)
    ]
    df = table(spark, rng.sample(rows, len(rows)), "key", "position", "amount")

    partition_sizes = (
        range_partition_groups(df, ["key"], ["position"]).groupBy("slice").count()
    )
    assert max(to_sorted_tuples(partition_sizes, "count"))[0] < len(rows) / 4
    totals = with_running_total(df, ["key"], ["position"], F.col("amount")).drop(
        "amount"
    )
    assert to_sorted_tuples(totals) == [
        (key, position, total, sum(amounts))
        for key, amounts in groups.items()
        for position, total in enumerate(accumulate(amounts))
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = [("many", 1001), ("none", 0), ("one", 1), ("ten", 10)]
    repeated = repeat_rows(table(spark, counts, "name", "times"), "times", chunk=10)
    assert to_sorted_tuples(repeated.groupBy("name").count()) == [
        row for row in counts if row[1]
    ]
    assert (
        max(
            to_sorted_tuples(repeated.groupBy(F.spark_partition_id()).count(), "count")
        )[0]
        < 300
    )


def test_shared_elements_returns_exactly_pairs_sharing_at_least_two(members, sets):
    result = defaultdict(list)
    for item, other, element in to_sorted_tuples(shared_elements(members, tile_size=7)):
        result[item, other].append(element)
    shared = {(a, b): sorted(sets[a] & sets[b]) for a, b in combinations(sets, 2)}
    assert result == {
        pair: elements for pair, elements in shared.items() if len(elements) > 1
    }


def test_top_overlaps_match_brute_force(members, sets):
    expected = []
    for item, elements in sets.items():
        ranked = sorted(
            (-len(elements & sets[other]), other) for other in sets.keys() - {item}
        )[:3]
        expected += [
            (item, rank, other, -n) for rank, (n, other) in enumerate(ranked, 1) if n
        ]
    result = top_overlaps(members, 3, tile_size=7)
    assert to_sorted_tuples(result, "item", "rank", "other", "shared") == expected


def test_element_shared_by_all_items_is_not_expanded_into_pairs(spark):
    item = F.col("id")
    elements = F.explode(F.array(F.lit(-1), F.floor(item / 2)))
    skewed_df = spark.range(100_000).select(
        item.alias("item"), elements.alias("element")
    )
    assert shared_elements(skewed_df).count() == 100_000
    assert to_sorted_tuples(
        top_overlaps(skewed_df, 2).groupBy("rank", "shared").count()
    ) == [
        (1, 2, 100_000),
        (2, 1, 100_000),
    ]


@pytest.fixture
def candidates(monkeypatch):
    """Record the output row count of each tiled join on elements."""
    counts, original_join = [], overlap._tiled_join

    def counting_join(*args):
        counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(overlap, "_tiled_join", counting_join)
    return counts


def test_shared_elements_bounds_candidates_with_multiple_hot_keys(spark, candidates):
    # Two items on the grid share at most one of row, column and diagonal; items 2k and 2k + 1
    # share three more elements.
    side = 61
    rows = [
        (item, element)
        for item, (x, y) in enumerate(
            divmod(item, side) for item in range(side * side - 1)
        )
        for element in (
            f"x{x}",
            f"y{y}",
            f"d{(x + y) % side}",
            *(f"{item // 2}{n}" for n in "abc"),
        )
    ]
    pairs = (
        shared_elements(table(spark, rows, "item", "element"))
        .drop("element")
        .distinct()
    )
    assert to_sorted_tuples(pairs) == [
        (item, item + 1) for item in range(0, side * side - 1, 2)
    ]
    assert sum(candidates) <= 6 * len(rows)


def test_top_overlaps_bounds_candidates_with_twenty_hot_keys(spark, candidates):
    rows = [
        (item, element)
        for item in range(1000)
        for element in (*range(-20, 0), item // 2)
    ]
    result = top_overlaps(table(spark, rows, "item", "element"), 2)
    assert to_sorted_tuples(result, "item", "rank", "other", "shared") == [
        row
        for item in range(1000)
        for row in [(item, 1, item ^ 1, 21), (item, 2, 2 * (item < 2), 20)]
    ]
    assert sum(candidates) <= 3 * len(rows)


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(199, leaf) for leaf in range(100, 200)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    components = by_hand.find_components(range(300), edges)
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert to_sorted_tuples(component_roots(table(spark, edges, "a", "b"))) == expected


def test_page_rank_is_unchanged_by_hub_sharding(spark):
    edges = [(0, leaf) for leaf in range(1, 20)] + [(1, 2), (2, 20)]
    adjacency = np.zeros((21, 21))
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = 1
    expected = np.full(21, 1 / 21)
    for _ in range(6):
        expected = 0.15 / 21 + 0.85 * adjacency @ (expected / adjacency.sum(axis=0))
    with Graph(make_bidirectional_edges(spark, edges), shard_size=4) as graph:
        scores = to_sorted_tuples(
            page_rank(graph, steps=6, damping=0.85), "node", "score"
        )
    assert [score for _, score in scores] == pytest.approx(expected)


def test_bfs_picks_smallest_predecessor_and_omits_unreachable_nodes(spark):
    tickers_by_owner = {"x": "SBA", "y": "BC", "z": "AC", "w": "CD", "v": "EF"}
    edges = [
        (owner, ticker)
        for owner, tickers in tickers_by_owner.items()
        for ticker in tickers
    ]
    with Graph(make_bidirectional_edges(spark, edges), shard_size=2) as graph:
        result = to_sorted_tuples(
            same_side_distances(graph, table(spark, [("S",)], "node"))
        )
    assert result == [
        ("A", 1, "S"),
        ("B", 1, "S"),
        ("C", 2, "A"),
        ("D", 3, "C"),
        ("S", 0, None),
    ]


def test_communities_recover_ring_of_cliques(spark):
    cliques = [list(range(start, start + 6)) for start in range(0, 36, 6)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 36) for clique in cliques]
    result = find_communities(
        make_bidirectional_edges(spark, edges).withColumn("weight", F.lit(1))
    )
    groups = result.groupBy("community").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert [nodes for (nodes,) in to_sorted_tuples(groups, "nodes")] == cliques


def test_communities_converge_in_few_passes_on_chain_with_increasing_weights(spark):
    chain = make_bidirectional_edges(spark, list(pairwise(range(2001))))
    graph = chain.withColumn("weight", F.greatest("node", "neighbour"))
    with patch.object(communities, "_merges", wraps=communities._merges) as merge_spy:
        community_by_node = dict(to_sorted_tuples(find_communities(graph)))
    assert merge_spy.call_count <= 16
    assert 25 <= len(set(community_by_node.values())) <= 60

    volumes = defaultdict(int)
    for node, _, weight in to_sorted_tuples(graph):
        volumes[community_by_node[node]] += weight
    for weight, (a, b) in enumerate(
        pairwise(map(community_by_node.get, range(2001))), 1
    ):
        assert a == b or weight <= volumes[a] * volumes[b] / sum(volumes.values())

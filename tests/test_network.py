"""Tests for network queries that have no reference SQL statement."""

from collections import Counter, defaultdict
from itertools import combinations

from filingdesk.plans.network.names import owner_name_resolution
from filingdesk.plans.network.structure import (
    detect_company_communities,
    insider_communities,
)
from tests.support import by_hand
from tests.support.compare import (
    assert_same_rows,
    read_records,
    to_records,
    to_sorted_tuples,
)
from tests.support.rows import trade, make_trades_frame


def count_affiliations(data_dir):
    pairs = (
        (row["ticker"], row["owner"])
        for row in read_records(data_dir, "insider_trades")
    )
    return Counter(pair for pair in pairs if all(pair))


def names_match(*owners):
    normalized = (
        " ".join(name.lower().replace(".", "").replace(",", "").split())
        for name in owners
    )
    short, long = sorted(normalized, key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) <= 1
    return any(long[:index] + long[index + 1 :] == short for index in range(len(long)))


def test_name_resolution_matches_brute_force(spark, data_dir):
    counts = count_affiliations(data_dir)
    matches = [
        (a, b)
        for a, b in combinations(counts, 2)
        if a[0] == b[0] and names_match(a[1], b[1])
    ]
    expected = [
        {
            "ticker": ticker,
            "owner": owner,
            "transaction_count": counts[ticker, owner],
            "spellings": len(component),
            "canonical_owner": min(component, key=lambda pair: (-counts[pair], pair))[
                1
            ],
        }
        for (ticker, owner), component in by_hand.find_components(
            counts, matches
        ).items()
    ]
    assert matches
    assert_same_rows(to_records(owner_name_resolution(spark, data_dir)), expected)


def test_bridge_edge_does_not_merge_company_communities(spark):
    tickers_by_owner = {
        "p": "ABC",
        "q": "ABC",
        "r": "ABC",
        "x": "DEF",
        "y": "DEF",
        "z": "DEF",
    }
    tickers_by_owner |= {"bridge": "CD", "loner": "G"}
    rows = [
        trade(ticker, owner=owner)
        for owner, tickers in tickers_by_owner.items()
        for ticker in tickers
    ]
    result = detect_company_communities(make_trades_frame(spark, rows))
    assert to_sorted_tuples(result, "ticker", "community") == list(
        zip("ABCDEFG", "AAADDDG", strict=True)
    )
    assert to_sorted_tuples(
        result.filter("ticker IN ('A', 'G')").drop("community")
    ) == [
        ("A", 3, 6, 1.0),
        ("G", 1, 0, None),
    ]


def test_shared_owner_links_companies_regardless_of_portfolio_size(spark):
    rows = [
        trade(f"{size}-{n}", owner=str(size))
        for size in (16, 17, 40)
        for n in range(size)
    ]
    result = (
        detect_company_communities(make_trades_frame(spark, rows))
        .drop("ticker")
        .distinct()
    )
    assert to_sorted_tuples(result) == [
        ("16-0", 16, 15, 1.0),
        ("17-0", 17, 16, 1.0),
        ("40-0", 40, 39, 1.0),
    ]


def test_communities_have_high_modularity(spark, sample_dir):
    community_by_ticker = dict(
        to_sorted_tuples(insider_communities(spark, sample_dir), "ticker", "community")
    )
    communities_by_owner = defaultdict(list)
    for ticker, owner in count_affiliations(sample_dir):
        communities_by_owner[owner].append(community_by_ticker[ticker])
    edges = [
        pair
        for labels in communities_by_owner.values()
        for pair in combinations(labels, 2)
    ]
    volumes = Counter(label for edge in edges for label in edge)
    internal_fraction = sum(a == b for a, b in edges) / len(edges)
    modularity = internal_fraction - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.7

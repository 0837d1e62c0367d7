"""Tests for the Chosen Path similarity join against an all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest

from filingdesk.llm import jaccard
from filingdesk.llm.jaccard import JoinSettings, drop_near_duplicates, near_duplicates
from filingdesk.llm.queries import text_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    replaced,
    collect_sorted_rows,
)
from tests.support import by_hand
from tests.support.compare import read_records


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(texts):
    shingle_sets = {key: shingles(text) for key, text in texts.items()}
    inverted_index = defaultdict(list)
    for key, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(key)
    overlap_counts = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 5 * n >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    degrees = Counter(key for edge in edges for key in edge)
    components = by_hand.find_components(shingle_sets, edges)
    return sort_rows(
        (key, min(components[key]), degrees[key], key == min(components[key]))
        for key in shingle_sets
    )


def test_sample_corpus_duplicates_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    assert collect_sorted_rows(text_duplicates(spark, sample_dir)) == brute_force(texts)


@pytest.mark.usefixtures("spread_out")
def test_clusters_chains_and_edge_cases_match_brute_force_with_small_buckets_and_blocks(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two  words",
        *[prose(1)] * 150,
    ]
    texts += [replaced(prose(1), position) for position in range(60)]
    texts += [f"{prose(2, 30)} {prose(100 + i, 40)}" for i in range(60)]
    texts += [
        " ".join(prose(3, 300).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += [prose(4, 54), prose(4, 44), prose(5, 54), prose(5, 43)]
    texts += [prose(6, 100_000), replaced(prose(6, 100_000), 99_999)]
    settings = JoinSettings(recall=0.99999, bucket_size=24, block_rows=16)
    with (
        patch.object(jaccard, "_probe", wraps=jaccard._probe) as probe_spy,
        patch.object(jaccard, "_PLANNED_DEPTH", 1),
    ):
        result_df = near_duplicates(documents(spark, enumerate(texts)), settings)
    assert probe_spy.call_count > 1
    assert collect_sorted_rows(result_df) == brute_force(dict(enumerate(texts)))


def test_keeps_one_row_per_cluster_and_rows_with_null_ids(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, replaced(prose(1), 50)),
        (3, None),
        (None, prose(1)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, [rows[0], *rows[3:]])
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_recall_decreases_with_depth_and_increases_with_runs():
    recall = JoinSettings().recall_of
    assert recall([]) == 0
    assert recall([1]) == pytest.approx(0.84, abs=0.005)
    assert recall([20] * 10) < 0.999 < recall([4] * 10)
    extra_runs = JoinSettings().runs_needed(0.999, [20] * 10)
    assert recall([20] * (9 + extra_runs)) < 0.999 <= recall([20] * (10 + extra_runs))


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)

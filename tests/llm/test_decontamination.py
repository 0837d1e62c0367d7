"""Tests for spaced-seed decontamination against brute-force matching at every alignment."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from filingdesk.llm.decontamination import (
    OverlapRule,
    measure_contamination,
    drop_contaminated,
    find_overlaps,
)
from filingdesk.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    prose,
    replaced,
    collect_sorted_rows,
    table,
)
from tests.support.compare import read_records
from tests.support.plans import recorded_plans


def split(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def matches_needed(length):
    return min(13, max(8, math.ceil(length * 13 / 16)))


def overlaps(text, item):
    """Return whether any alignment has enough matching words within a 16-word window."""
    item_positions = defaultdict(list)
    matches_by_offset = defaultdict(list)
    for item_pos, word in enumerate(split(item)):
        item_positions[word].append(item_pos)
    for text_pos, word in enumerate(split(text)):
        for item_pos in item_positions.get(word, ()):
            matches_by_offset[text_pos - item_pos].append(item_pos)
    gap = matches_needed(len(split(item))) - 1
    return any(
        b - a < 16
        for matches in matches_by_offset.values()
        for a, b in zip(matches, matches[gap:], strict=False)
    )


@pytest.mark.parametrize("length", range(8, 17))
def test_seed_masks_cover_all_substitution_patterns(length):
    seeds = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in OverlapRule().masks
        for start in range(length - len(mask) + 1)
    ]
    for substitutions in combinations(range(length), length - matches_needed(length)):
        assert any(seed.isdisjoint(substitutions) for seed in seeds)


@pytest.mark.usefixtures("spread_out")
def test_overlaps_with_random_substitutions_match_brute_force(spark):
    rng = random.Random(1)
    items = [prose(length, length) for length in (7, 8, 9, 11, 14, 16, 25, 60)]
    texts = list(EDGE_CASE_TEXTS)
    for i in range(300):
        mutated_item = replaced(
            rng.choice(items), *rng.sample(range(60), rng.randrange(25))
        )
        texts.append(f"{prose(1000 + i, i % 9)} {mutated_item} {prose(-i, i % 4)}")
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlaps(text, item)
    }
    benchmark_df = with_conflicting_columns(table(spark, "benchmark", enumerate(items)))
    overlaps_df = find_overlaps(documents(spark, enumerate(texts)), benchmark_df)
    assert 100 < len(expected) < 250
    assert set(collect_sorted_rows(overlaps_df, "doc_id", "item_id")) == expected


def test_locates_overlap_at_end_of_long_document(spark):
    item = prose(1, 30)
    item_suffix = " ".join(item.split()[10:])
    texts = [
        f"{prose(2, 200_000)} {replaced(item, 0, 9).upper()}",
        item_suffix.replace(" ", ", "),
    ]
    texts += [prose(1, 13), prose(1, 12)]
    benchmark_df = table(
        spark, "benchmark", [(8, item), (7, item), (9, None), (None, "")]
    )
    assert collect_sorted_rows(
        find_overlaps(documents(spark, enumerate(texts)), benchmark_df)
    ) == [
        (0, 7, 200_001, 200_029, 28, 1),
        (1, 7, 0, 19, 20, 0),
        (2, 7, 0, 12, 13, 0),
    ]


def test_prefilters_seeds_when_benchmark_exceeds_broadcast_limit(spark, settings):
    settings({"spark.filingdesk.broadcastBytes": "3000"})
    items = [prose(i, 30) for i in range(40)]
    texts = [f"{prose(-i)} {replaced(item, 9)}" for i, item in enumerate(items, 100)]
    docs_df = documents(spark, enumerate([*texts, *map(prose, range(200, 300))]))
    with recorded_plans() as plans:
        overlaps_df = find_overlaps(
            docs_df, table(spark, "benchmark", enumerate(items))
        )
    assert "BroadcastHashJoin LeftSemi" in "".join(plans)
    assert set(collect_sorted_rows(overlaps_df)) == {
        (key, key, 100, 129, 29, 1) for key in range(40)
    }


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(split(row["text"])) for row in read_records(sample_dir, "benchmark")
    ]
    rows = read_records(sample_dir, "documents")
    texts = {row["doc_id"]: " ".join(split(row["text"])) for row in rows}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    result_df = benchmark_contamination(spark, sample_dir)
    assert dict(collect_sorted_rows(result_df, "doc_id", "contaminated")) == expected


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, None), (None, prose(1))]
    benchmark_df = table(spark, "benchmark", [(None, prose(1))])
    expected = [(1, True, 1, 100), (2, False, 0, 0), (None, False, 0, 0)]
    assert (
        collect_sorted_rows(measure_contamination(documents(spark, rows), benchmark_df))
        == expected
    )
    clean_df = drop_contaminated(documents(spark, rows), benchmark_df)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        documents(spark, rows[2:])
    )
    assert drop_contaminated(
        documents(spark, rows), benchmark_df.limit(0)
    ).count() == len(rows)
    assert measure_contamination(documents(spark, []), benchmark_df).isEmpty()

"""Tests for the spill-tree forest against an all-pairs comparison. All vectors are synthetic."""

import math
from collections import Counter
from itertools import count

import numpy as np
import pytest

from filingdesk.llm.embedding_dedup import ForestSettings, near_duplicate_vectors
from tests.llm.corpus import (
    with_conflicting_columns,
    sort_rows,
    collect_sorted_rows,
    table,
)
from tests.support import by_hand


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with the given cosine similarity to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    noise = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(vectors, labels):
    similarities = unit(vectors) @ unit(vectors).T
    edges = np.argwhere(
        np.triu((similarities >= 0.98) & (labels[:, None] == labels), 1)
    ).tolist()
    degrees = Counter(key for edge in edges for key in edge)
    components = by_hand.find_components(range(len(labels)), edges)
    roots = {key: min(component) for key, component in components.items()}
    return sort_rows(
        (key, degrees[key], root, key == root) for key, root in roots.items()
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "forest",
    [ForestSettings(), ForestSettings(leaf_size=40, sample_size=300, block_rows=64)],
)
def test_matches_brute_force_for_near_threshold_pairs_and_dense_cluster(spark, forest):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((300, 32)) + 0.5)
    cluster = rotate_vectors(np.repeat(base[:1], 300, axis=0), 0.991, rng)
    parts = [
        base,
        rotate_vectors(base, 0.9801, rng),
        rotate_vectors(base, 0.9799, rng),
        cluster,
    ]
    vectors = (
        np.vstack([*parts, np.repeat(base[1:2], 100, axis=0)]).astype("f4").astype("f8")
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    embeddings_df = table(
        spark, "embeddings", zip(count(), vectors.tolist(), labels.tolist())
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(embeddings_df, forest)
    ) == brute_force(vectors, labels)


def test_invalid_vectors_and_labels_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [*((vector, 1) for vector in invalid_vectors), ([1.0, 2.0], None)] * 2
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    rows = [(key, *row) for key, row in enumerate(singletons)]
    rows += [(100, [1.0, 2.0], 1), (100, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)]
    rows += [(101, [1e38, 2e38], 1), (102, [1e-38, 2e-38], 1)]
    expected = [(key, 0, key, True) for key in range(len(singletons))]
    expected += [(key, 2, 100, key == 100) for key in (100, 101, 102)]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(table(spark, "embeddings", rows))
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_keeps_all_rows_when_no_vector_is_valid(spark):
    embeddings_df = table(
        spark, "embeddings", [(1, None, 1), (2, [0.0], 1), (3, [0.0], 1)]
    )
    assert collect_sorted_rows(near_duplicate_vectors(embeddings_df)) == [
        (key, 0, key, True) for key in (1, 2, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, "embeddings", [])).isEmpty()

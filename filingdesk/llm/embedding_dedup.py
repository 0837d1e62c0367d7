"""Near-duplicate vector detection using a forest of random-projection spill trees.

See Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms" (2004).
Each node splits its vectors on a random projection, and vectors near the split *spill* into both
children. The trees index only an int8-quantized *sketch* of each vector. Sketches are compared
within leaves, candidates are verified on the full vectors, and links from all trees are merged.

The trees are built in passes. Each oversized node chooses its next few levels of splits from a
bounded sample, then routes all of its vectors through those splits in shards of bounded size. The
trees share a root, so the first and largest pass shuffles each sketch once for the whole forest.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.llm.linking import (
    BLOCK_ROWS,
    assign_duplicate_classes,
    cluster_similar_rows,
    fetch_members,
    deduplicate_by_fingerprint,
    verify_groups,
)
from filingdesk.llm.tasks import Columns, map_blocks, map_groups
from filingdesk.operators.joins import lookup_join
from filingdesk.workspace import materialize_table

_LEVELS_PER_PASS = 24
_MIN_SAMPLE_SIZE = 16
_NUM_CANDIDATE_DIRECTIONS = 4
# A split must reduce the node's pairwise comparisons to at most this fraction.
_MAX_SPLIT_COST_RATIO = 0.9


@dataclass(frozen=True)
class ForestSettings:
    """Similarity threshold and search parameters for the spill tree forest.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        trees: Number of independent trees. With the default spill, each level of a tree separates
            about 1.3% of the pairs at the threshold.
        spill: Maximum distance from a split at which a vector goes to both children, as a fraction
            of the typical gap between the projections of a pair at the threshold.
        leaf_size: Nodes up to this size are not split further.
        sample_size: Approximate number of vectors sampled to choose a node's splits, and per task.
        block_rows: Number of rows per side of a tile in the exact comparison.
    """

    threshold: float = 0.98
    trees: int = 8
    spill: float = 0.5
    leaf_size: int = 192
    sample_size: int = 4096
    block_rows: int = BLOCK_ROWS

    @property
    def margin(self) -> float:
        """The spill margin, as a distance along a direction with standard normal components."""
        return self.spill * math.sqrt(2 - 2 * self.threshold)


def near_duplicate_vectors(
    embeddings: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Find near duplicates and return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two ``embedding`` values are compared, in double precision, only if they have the same length
    and ``label``. The component id is the smallest id in the connected component, and that vector
    is kept. A vector is never linked if its label is null, or if it is null, empty, all zeros, or
    contains a null or non-finite value. Rows with a null id are dropped, and rows with the same id
    are deduplicated deterministically by content. Identical vectors are linked like any others.
    Other columns are ignored, and empty input returns no rows.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(is_valid, content_hash).alias("fingerprint"),
        F.xxhash64("label", F.size(vector)).alias("kind"),
        F.when(is_valid, vector).otherwise(F.array()).alias("item"),
    )
    sketches = map_blocks(
        vectors,
        "item",
        _quantize_vectors,
        "id BIGINT, fingerprint BINARY, kind BIGINT, sketch BINARY",
    )
    fingerprints, originals = deduplicate_by_fingerprint(materialize_table(sketches))
    members = fetch_members(
        _find_candidate_groups(originals, settings), originals, vectors
    )

    def are_linked(items: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matrix = _to_scaled_matrix(items)
        norms = np.linalg.norm(matrix, axis=1)
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        return cosines >= settings.threshold

    links = verify_groups(members, 4 * F.size("item"), are_linked, settings.block_rows)
    return assign_duplicate_classes(fingerprints, originals, links).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _find_candidate_groups(originals: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return ``id`` and ``group`` rows for clusters in small leaves and for unsplittable leaves."""
    sketches = originals.select("id", "sketch")
    assigned = originals.select("id", F.col("kind").alias("node"))
    small_leaves, dense_groups = [], []
    for num_trees in chain([settings.trees], repeat(1)):
        sized = lookup_join(
            assigned, assigned.groupBy("node").agg(F.count("*").alias("size")), ["node"]
        )
        small_leaves.append(sized.filter(F.col("size").between(2, settings.leaf_size)))
        oversized = sized.filter(F.col("size") > settings.leaf_size)
        if oversized.isEmpty():
            break
        routed = materialize_table(
            _descend_trees(oversized, sketches, num_trees, settings)
        )
        children = routed.select(
            "id", F.xxhash64("node", "place").alias("node"), "tight"
        )
        dense = children.filter("tight")
        assigned = children.filter(~F.col("tight")).drop("tight")
        group_ids = dense.groupBy("node").agg(F.min("id").alias("group"))
        dense_groups.append(
            lookup_join(dense, group_ids, ["node"]).select("id", "group")
        )

    leaf_clusters = map_groups(
        reduce(DataFrame.union, small_leaves)
        .join(sketches, "id")
        .select("node", "id", "sketch"),
        ["node"],
        lambda leaf: _cluster_sketches(leaf, settings.threshold),
        "id BIGINT, group BIGINT",
    )
    return reduce(DataFrame.union, dense_groups, leaf_clusters)


def _quantize_vectors(block: pa.RecordBatch) -> Columns:
    """Quantize each vector to int8, scaling its maximum absolute value to 127."""
    values = block["item"].flatten().to_numpy().astype(np.float64)
    lengths = pc.list_value_length(block["item"]).to_numpy()
    starts = np.cumsum(lengths) - lengths
    non_empty = lengths > 0
    max_abs = np.repeat(
        np.maximum.reduceat(np.abs(values), starts[non_empty]), lengths[non_empty]
    )
    quantized = np.split(np.rint(values / max_abs * 127).astype(np.int8), starts[1:])
    sketches = [sketch.tobytes() for sketch in quantized]
    return block["id"], block["fingerprint"], block["kind"], sketches


def _cluster_sketches(leaf: pa.RecordBatch, threshold: float) -> Columns:
    """Cluster a leaf's sketches, allowing for the worst-case angular error from quantization."""
    vectors, norms = _unit_vectors(leaf)
    max_error = np.arcsin(np.minimum(1, math.sqrt(vectors.shape[1]) / 2 / norms))
    angles = np.arccos(np.clip(vectors @ vectors.T, -1, 1))
    return cluster_similar_rows(
        leaf["id"].to_numpy(), angles <= math.acos(threshold) + max_error + max_error.T
    )


def _descend_trees(
    nodes: DataFrame, sketches: DataFrame, num_trees: int, settings: ForestSettings
) -> DataFrame:
    """Route each vector to every tree position (``place``) it reaches below ``node`` in this pass.

    Each node has ``num_trees`` subtrees, rooted at positions ``num_trees`` to
    ``2 * num_trees - 1``. The children of position p are 2p and 2p + 1.
    """
    roots = range(num_trees, 2 * num_trees)

    def choose_node_splits(sample: pa.Table) -> pa.Table:
        return _choose_splits(sample, roots, settings)

    def route_shard(shard: pa.Table, splits: pa.Table) -> pa.Table:
        return _route_vectors(shard, splits, roots, settings.margin)

    num_shards = F.ceil(F.col("size") / settings.sample_size)
    shard = F.pmod(F.xxhash64("node", "id"), num_shards)
    members = nodes.withColumn("shard", shard).join(sketches, "id")
    splits = materialize_table(
        members.filter(F.col("shard") == 0)
        .groupBy("node")
        .applyInArrow(
            choose_node_splits,
            "node BIGINT, size BIGINT, place BIGINT, direction ARRAY<DOUBLE>, cut DOUBLE",
        )
    )
    splits_by_shard = splits.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        members.groupBy("node", "shard")
        .cogroup(splits_by_shard.groupBy("node", "shard"))
        .applyInArrow(
            route_shard, "node BIGINT, id BIGINT, place BIGINT, tight BOOLEAN"
        )
    )


def _choose_splits(
    sample: pa.Table, roots: range, settings: ForestSettings
) -> pa.Table:
    """Return one row per tree position to split, with a null ``cut`` if it is unsplittable."""
    node = sample["node"][0].as_py()
    size = sample["size"][0].as_py()
    # Child sizes are only estimated from the sample, so target a size below the limit.
    target_size = 0.75 * settings.leaf_size * len(sample) / size
    vectors, _ = _unit_vectors(sample)
    splits = []
    stack = [(root, vectors) for root in roots]
    while stack:
        position, vectors = stack.pop()
        rng = np.random.default_rng([node % 2**64, position])
        direction, split_value = _find_best_split(vectors, rng, settings.margin)
        splits.append((position, direction, split_value))
        if (
            split_value is not None
            and (position // roots.start).bit_length() < _LEVELS_PER_PASS
        ):
            for child, mask in _assign_children(
                position, vectors @ direction - split_value, settings.margin
            ):
                if mask.sum() > max(target_size, _MIN_SAMPLE_SIZE):
                    stack.append((child, vectors[mask]))
    positions, directions, split_values = zip(*splits, strict=True)
    return pa.table(
        {
            "node": [node] * len(splits),
            "size": [size] * len(splits),
            "place": positions,
            "direction": pa.array(directions, pa.list_(pa.float64())),
            "cut": pa.array(split_values, pa.float64()),
        }
    )


def _find_best_split(
    vectors: np.ndarray, rng: np.random.Generator, margin: float
) -> tuple[np.ndarray | None, float | None]:
    """Return a random direction and the split value that minimizes pairwise comparisons.

    The best split is near the median, unless a dense cluster there would spill entirely into both
    children. Returns ``(None, None)`` if no candidate direction reduces the comparisons enough.
    """
    for direction in rng.standard_normal((_NUM_CANDIDATE_DIRECTIONS, vectors.shape[1])):
        projections = np.sort(vectors @ direction)
        split_values = np.linspace(projections[0], projections[-1], 65)
        left_sizes = np.searchsorted(projections, split_values + margin, side="right")
        right_sizes = len(projections) - np.searchsorted(
            projections, split_values - margin
        )
        comparisons = left_sizes**2 + right_sizes**2
        if comparisons.min() <= _MAX_SPLIT_COST_RATIO * len(projections) ** 2:
            return direction, split_values[comparisons.argmin()]
    return None, None


def _route_vectors(
    shard: pa.Table, splits: pa.Table, roots: range, margin: float
) -> pa.Table:
    splits_by_position = {row["place"]: row for row in splits.to_pylist()}
    vectors, _ = _unit_vectors(shard)
    leaves = []
    stack = [(root, np.arange(len(shard))) for root in roots]
    while stack:
        position, rows = stack.pop()
        split = splits_by_position.get(position)
        if split is None or split["cut"] is None or not len(rows):
            is_dense = split is not None or position in roots
            leaves.append(
                (rows, np.full(len(rows), position), np.full(len(rows), is_dense))
            )
        else:
            offsets = vectors[rows] @ split["direction"] - split["cut"]
            stack += [
                (child, rows[mask])
                for child, mask in _assign_children(position, offsets, margin)
            ]
    rows, positions, is_dense = map(np.concatenate, zip(*leaves, strict=True))
    routed = shard.select(["node", "id"]).take(rows)
    return routed.append_column("place", [positions]).append_column("tight", [is_dense])


def _assign_children(
    position: int, offsets: np.ndarray, margin: float
) -> list[tuple[int, np.ndarray]]:
    return [(2 * position, offsets <= margin), (2 * position + 1, offsets >= -margin)]


def _unit_vectors(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized sketches and their original norms."""
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.int8).reshape(
        len(batch), -1
    )
    norms = np.linalg.norm(sketches, axis=1, keepdims=True)
    return sketches / norms, norms


def _to_scaled_matrix(items: pa.Array) -> np.ndarray:
    """Return vectors as float64 rows, scaled by exact powers of two so squares cannot overflow."""
    values = items.flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(len(items), len(values) // max(1, len(items)))
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(vectors, -exponents)

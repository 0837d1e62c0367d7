"""Resolve overlapping candidate groups into near-duplicate classes without materializing pairs.

Exact duplicates are first collapsed to one canonical row, the *original*, with a copy count.
Groups are then verified in tiles of bounded size. Each tile emits a link count and one spanning
link per row, so the output size stays linear even when a group is fully connected.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.llm.tasks import Columns, map_groups
from filingdesk.operators.components import component_roots
from filingdesk.operators.joins import broadcast_if_small, lookup_join, sparse_join
from filingdesk.workspace import materialize_table

BLOCK_ROWS = 1024
BLOCK_BYTES = 3 << 20

# Maps a tile's items and its left and right row indices to a boolean matrix of linked pairs.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

_VALUES_PER_PRODUCT = 2048
_SPREAD = 16


def deduplicate_by_fingerprint(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the ``id`` to ``fingerprint`` mapping, and the originals with their ``copies``.

    An original is the row with the smallest id for its fingerprint. Rows with a null id are
    dropped, and duplicate ids resolve to their smallest fingerprint. A row with a null
    fingerprint is neither an original nor a duplicate.
    """
    fingerprints = materialize_table(
        df.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    original_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    originals = (
        df.drop("id").dropDuplicates(["fingerprint"]).join(original_ids, "fingerprint")
    )
    return fingerprints, materialize_table(originals)


def fetch_members(
    candidate_groups: DataFrame, originals: DataFrame, items: DataFrame
) -> DataFrame:
    """Materialize one row per candidate with its ``copies``, ``groups`` and full ``item``.

    Args:
        candidate_groups: Rows mapping an original's ``id`` to each ``group`` it belongs to.
        items: The input's ``id``, ``fingerprint`` and ``item``. Few non-candidates are shuffled.
    """
    candidates = materialize_table(
        candidate_groups.groupBy("id")
        .agg(F.collect_set("group").alias("groups"))
        .join(originals.select("id", "fingerprint", "copies"), "id")
    )
    return materialize_table(
        sparse_join(
            items,
            candidates,
            ["id", "fingerprint"],
            row_bytes=96 + 8 * F.size("groups"),
        )
        .dropDuplicates(["id"])
        .select("id", "copies", "groups", "item")
    )


def verify_groups(
    members: DataFrame,
    item_bytes: Column,
    compare: Comparison,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare rows within each group, counting each pair only in the lowest group it shares.

    Large groups are split into blocks, and each pair of blocks forms a tile. Blocks stay small
    until a group has over a hundred tiles to distribute across tasks, then grow to ``block_rows``.

    Args:
        members: Materialized rows of ``id``, ``copies``, ``groups`` and the ``item`` to compare.

    Returns:
        One row per tile and linked ``id``, with its ``n_links`` in that tile (including exact
        duplicates) and the smallest id reachable within the tile as ``root``.
    """
    exploded = members.withColumn("group", F.explode("groups"))
    full_blocks = F.count("*") / block_rows
    num_blocks = F.greatest(
        F.least(full_blocks, F.lit(1)) * _SPREAD,
        full_blocks,
        F.sum(item_bytes) / BLOCK_BYTES,
    )
    large_groups = materialize_table(
        exploded.groupBy("group")
        .agg(F.ceil(num_blocks).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    tiles = (
        exploded.join(broadcast_if_small(large_groups), "group", "left")
        .fillna({"blocks": 1})
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "group",
            F.least("own", "other").alias("left"),
            F.greatest("own", "other").alias("right"),
            "own",
            "id",
            "copies",
            "item",
            F.filter("groups", lambda group: group < F.col("group")).alias(
                "lower_groups"
            ),
        )
    )
    return map_groups(
        tiles,
        ["group", "left", "right"],
        lambda tile: _verify_tile(tile, compare),
        "id BIGINT, n_links BIGINT, root BIGINT",
    )


def _verify_tile(tile: pa.RecordBatch, compare: Comparison) -> Columns:
    ids, copies, block_ids = (tile[name].to_numpy() for name in ("id", "copies", "own"))
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    linked = compare(tile["item"], left, right)
    if tile["left"][0] == tile["right"][0]:
        linked = np.triu(linked, 1)
    left_mask = linked.any(axis=1)
    right_mask = linked.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    linked = linked[left_mask][:, right_mask]
    lower_groups = tile["lower_groups"]
    rows = pc.list_parent_indices(lower_groups).to_numpy()
    groups = lower_groups.flatten().to_numpy()
    left_idx, right_idx = np.nonzero(
        linked & (compute_overlap_sizes(rows, groups, left, right)[0] == 0)
    )
    src, dst = left[left_idx], right[right_idx]
    n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    has_links = n_links > 0
    return (
        ids[has_links],
        n_links[has_links].astype(np.int64),
        ids[_find_local_roots(len(ids), src, dst)][has_links],
    )


def compute_overlap_sizes(
    rows: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection and union sizes of the ``left`` and ``right`` rows' values."""
    num_rows = 1 + max(indices.max(initial=0) for indices in (rows, left, right))
    codes = np.unique(values, return_inverse=True)[1]
    pairs = np.sort(codes * num_rows + rows)
    codes, rows = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], num_rows)
    sizes = np.bincount(rows, minlength=num_rows)
    is_shared = np.bincount(codes) > 1
    rows, codes = (
        rows[is_shared[codes]],
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]],
    )
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _VALUES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(codes, [start, start + _VALUES_PER_PRODUCT]))
        incidence = np.zeros((num_rows, codes[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], codes[chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes, sizes[left, None] + sizes[right] - intersection_sizes


def cluster_similar_rows(ids: np.ndarray, adjacency: np.ndarray) -> Columns:
    """Return ``id`` and ``group`` for the non-singleton connected components of ``adjacency``.

    Each group is labeled with its first id, so runs or trees that find the same cluster usually
    give it the same label and it is verified only once.
    """
    roots = _find_local_roots(len(ids), *np.nonzero(adjacency))
    is_clustered = np.bincount(roots)[roots] > 1
    return ids[is_clustered], ids[roots[is_clustered]]


def _find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def assign_duplicate_classes(
    fingerprints: DataFrame, originals: DataFrame, verified_links: DataFrame
) -> DataFrame:
    """Return every ``id`` with its ``n_links`` and ``class_id``, its component's smallest id."""
    links = materialize_table(verified_links)
    roots = component_roots(
        links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    )
    link_stats = (
        links.union(roots.select("node", F.lit(0), "root"))
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    )
    linked = (
        originals.join(link_stats, "id", "left")
        .select(
            "fingerprint",
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "id").alias("class_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    return lookup_join(fingerprints, linked, ["fingerprint"], "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )

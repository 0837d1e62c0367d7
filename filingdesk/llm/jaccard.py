"""Near-duplicate text detection using a chosen-path similarity join on word shingles.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each text is
reduced to a MinHash signature of 128 *tokens*. Each bucket samples its own signature positions and
is partitioned by the token at each, until it is small enough for brute force. Independent runs
repeat this until pairs at the threshold are found with the target recall. Every link is then
verified on the full shingle sets, so none is below the threshold.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.llm.linking import (
    BLOCK_ROWS,
    assign_duplicate_classes,
    cluster_similar_rows,
    fetch_members,
    compute_overlap_sizes,
    deduplicate_by_fingerprint,
    verify_groups,
)
from filingdesk.llm.tables import sanitize_text, exclude_documents
from filingdesk.llm.tasks import Columns, map_blocks, map_groups
from filingdesk.llm.words import run_starts, split_words
from filingdesk.operators.joins import broadcast_if_small, lookup_join
from filingdesk.operators.ranking import top_k
from filingdesk.workspace import materialize_table

SIGNATURE_LENGTH = 128

_PLANNED_DEPTH = 8
_ROWS_PER_COMPARISON = 16


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and search parameters for the similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to be linked.
        shingle_words: Words per shingle. Text is split on whitespace and lowercased.
        recall: Minimum probability of finding a pair that is exactly at the threshold and in the
            deepest bucket. Recall is higher for all other pairs.
        bucket_size: Buckets up to this size are searched by brute force.
        block_rows: Number of rows per side of a tile in the exact comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 2048
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "the threshold must be from 0.2 to 1, and the recall between 0 and 1"
            )

    def agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        matches = np.arange(SIGNATURE_LENGTH + 1)
        coefficients = np.array(
            [math.comb(SIGNATURE_LENGTH, k) for k in matches], float
        )
        return (
            coefficients
            * self.threshold**matches
            * (1 - self.threshold) ** (SIGNATURE_LENGTH - matches)
        )

    def least_agreement(self) -> int:
        """Return the minimum number of matching tokens for a candidate pair.

        This cutoff uses up to 0.1% of the false-negative budget.
        """
        return int(
            np.searchsorted(np.cumsum(self.agreement_odds()), (1 - self.recall) / 1000)
        )

    def recall_of(self, depths: list[int]) -> float:
        """Return the recall at the threshold, given each run's maximum depth in ``depths``."""
        similarity = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        p_extra_branch, num_branches = math.modf(1 / self.threshold)
        p_miss = [np.zeros(SIGNATURE_LENGTH + 1)]
        for _ in range(max(depths, default=0)):
            p_branch_miss = 1 - similarity * (1 - p_miss[-1])
            p_miss.append(
                p_branch_miss**num_branches
                * (1 - p_extra_branch + p_extra_branch * p_branch_miss)
            )
        p_found = 1 - math.prod(p_miss[depth] for depth in depths)
        return float(
            np.sum((self.agreement_odds() * p_found)[self.least_agreement() :])
        )

    def runs_needed(self, recall: float, depths: list[int]) -> int:
        """Return how many more runs are needed to reach ``recall``, given past runs' ``depths``."""
        planned = [max([_PLANNED_DEPTH, *depths])]
        return next(
            runs
            for runs in count()
            if self.recall_of(depths + planned * runs) >= recall
        )


def near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Find near duplicates and return ``class_id``, ``n_links`` and ``kept`` per ``doc_id``.

    The class id is the smallest id in the connected component, and that document is kept. Exact
    duplicates are linked to each other and to every match of their text. A text shorter than a
    shingle counts as one shingle. Null texts and texts with no words are never linked. Rows with a
    null id are dropped, and rows with the same id are deduplicated to the text with the lowest
    SHA-256. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        F.col("doc_id").alias("id"), sanitize_text(), _fingerprint()
    )
    signatures = map_blocks(
        texts,
        "text",
        lambda block: _compute_signatures(block, settings.shingle_words),
        "id BIGINT, fingerprint BINARY, tokens ARRAY<INT>, token_bytes BINARY",
    )
    fingerprints, originals = deduplicate_by_fingerprint(materialize_table(signatures))
    candidate_groups = _find_candidate_groups(originals, settings)
    members = fetch_members(
        candidate_groups, originals, texts.withColumnRenamed("text", "item")
    )

    def are_linked(items: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rows, shingles = split_words(items).shingles(settings.shingle_words)
        intersection_sizes, union_sizes = compute_overlap_sizes(
            rows, shingles, left, right
        )
        return intersection_sizes / np.maximum(union_sizes, 1) >= settings.threshold

    links = verify_groups(
        members, F.octet_length("item"), are_linked, settings.block_rows
    )
    return assign_duplicate_classes(fingerprints, originals, links).select(
        F.col("id").alias("doc_id"),
        "class_id",
        "n_links",
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one unmodified row of ``documents`` per duplicate class, and all rows with a null id."""
    retained = exclude_documents(
        documents, near_duplicates(documents, settings).filter(~F.col("kept"))
    )
    duplicate_ids = (
        retained.groupBy("doc_id")
        .agg(F.count("doc_id").alias("rows"))
        .filter("rows > 1")
    )
    if duplicate_ids.isEmpty():
        return retained
    candidates = retained.select("doc_id", _fingerprint(), F.struct("*").alias("row"))
    sort_keys = ["fingerprint", F.to_json("row")]
    first_rows = top_k(
        candidates.join(duplicate_ids, "doc_id", "left_semi"), ["doc_id"], sort_keys, 1
    )
    return exclude_documents(retained, duplicate_ids).union(first_rows.select("row.*"))


def _fingerprint() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("fingerprint")


def _compute_signatures(block: pa.RecordBatch, shingle_words: int) -> Columns:
    """Compute each text's MinHash signature, plus each token's low byte for brute-force search.

    Texts with no words get a null fingerprint.
    """
    rows, shingles = split_words(block["text"]).shingles(shingle_words)
    starts = run_starts(rows)
    multipliers = np.random.PCG64(0).random_raw(SIGNATURE_LENGTH) | np.uint64(1)
    tokens = np.zeros((len(block), SIGNATURE_LENGTH), np.int32)
    for position, multiplier in enumerate(multipliers):
        tokens[rows[starts], position] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    is_blank = np.bincount(rows, minlength=len(block)) == 0
    return (
        block["id"],
        block["fingerprint"].take(pa.array(np.arange(len(block)), mask=is_blank)),
        pa.FixedSizeListArray.from_arrays(tokens.ravel(), SIGNATURE_LENGTH),
        [row.tobytes() for row in tokens.astype(np.uint8)],
    )


def _find_candidate_groups(originals: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``id`` and ``group`` rows for the candidates that need an exact comparison.

    The initial runs reach the target recall down to a planned depth, and additional runs process
    only the documents that went deeper. Each phase gets half of the false-negative budget.
    """
    small_buckets, dense_groups, depths = [], [], []
    candidates = originals
    target_recall = (1 + settings.recall) / 2
    while runs := settings.runs_needed(target_recall, depths):
        roots = F.sequence(F.lit(len(depths)), F.lit(len(depths) + runs - 1)).cast(
            "array<bigint>"
        )
        pending = candidates.select(F.explode(roots).alias("bucket"), "id", "tokens")
        for depth in count(1):
            bucketed = _split_buckets(pending, settings.threshold)
            small_buckets.append(bucketed.filter(F.col("size") <= settings.bucket_size))
            oversized = bucketed.filter(F.col("size") > settings.bucket_size)
            if oversized.isEmpty():
                break
            probed = _probe(oversized, originals, settings.threshold)
            dense_groups.append(probed.filter("dense").select("id", "group"))
            pending = probed.filter(~F.col("dense"))
            if depth == _PLANNED_DEPTH and not depths:
                candidates = pending.dropDuplicates(["id"])
        depths += [depth] * runs

    min_matches = settings.least_agreement()
    bucket_clusters = map_groups(
        reduce(DataFrame.union, small_buckets)
        .join(originals, "id")
        .select("bucket", "id", "token_bytes"),
        ["bucket"],
        lambda bucket: _cluster_brute_force(bucket, min_matches),
        "id BIGINT, group BIGINT",
    )
    return reduce(DataFrame.union, dense_groups, bucket_clusters)


def _split_buckets(rows: DataFrame, threshold: float) -> DataFrame:
    """Split each ``bucket`` into child buckets, add their ``size``, and drop singletons.

    Each bucket samples 1 / threshold positions on average, so a pair at the threshold is expected
    to collide in one child.
    """
    uniform = F.pmod(F.xxhash64("bucket"), F.lit(1 << 20)) / (1 << 20)
    branch = F.explode(F.sequence(F.lit(1), F.floor(1 / threshold + uniform)))
    token = F.get(
        "tokens",
        F.pmod(F.xxhash64("bucket", "branch"), F.lit(SIGNATURE_LENGTH)).cast("int"),
    )
    children = rows.withColumn("branch", branch).select(
        F.xxhash64("bucket", "branch", token).alias("bucket"), "id"
    )
    sizes = (
        children.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return materialize_table(
        children.join(broadcast_if_small(materialize_table(sizes)), "bucket")
    )


def _probe(oversized: DataFrame, originals: DataFrame, threshold: float) -> DataFrame:
    """Join in the ``tokens`` and flag buckets that are too ``dense`` to shrink by splitting.

    Density is estimated from two random members. A bucket therefore goes to exact comparison with
    probability equal to its fraction of near-matching pairs, so the expected cost is proportional
    to the number of such pairs.
    """
    ids = broadcast_if_small(oversized.select("bucket", "id"))
    members = materialize_table(originals.select("id", "tokens").join(ids, "id"))
    sample_key = F.xxhash64("bucket", "id")
    matches = F.zip_with(
        F.min_by("tokens", sample_key),
        F.max_by("tokens", sample_key),
        lambda a, b: a == b,
    )
    density_flags = members.groupBy("bucket").agg(
        (
            F.size(F.array_remove(matches, False)) >= 0.9 * threshold * SIGNATURE_LENGTH
        ).alias("dense"),
        F.min("id").alias("group"),
    )
    return lookup_join(members, density_flags, ["bucket"])


def _cluster_brute_force(bucket: pa.RecordBatch, min_matches: int) -> Columns:
    """Compare all signature pairs in a bucket and label each cluster with its first id."""
    ids = bucket["id"].to_numpy()
    signatures = np.frombuffer(b"".join(bucket["token_bytes"].to_pylist()), np.uint8)
    by_token = signatures.reshape(-1, SIGNATURE_LENGTH).T.copy()
    adjacency = np.zeros((len(ids), len(ids)), bool)
    for start in range(0, len(ids), _ROWS_PER_COMPARISON):
        rows = slice(start, start + _ROWS_PER_COMPARISON)
        matches = (by_token[:, rows, None] == by_token[:, None, start:]).view(np.uint8)
        adjacency[rows, start:] = matches.sum(axis=0, dtype=np.uint8) >= min_matches
    return cluster_similar_rows(ids, adjacency)

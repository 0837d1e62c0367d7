"""Toxicity classification based on compression distance.

A *window* is a space-padded word, or a slice of a very long word. Each window is compressed with
two Zstandard dictionaries, one trained on toxic text and one on ordinary text. Its *affinity* is
the fraction of bytes saved by the toxic dictionary, so windows that only resemble toxic ones, such
as unseen inflections, also score. A text is scored by how far its top windows exceed a threshold,
so the signal is not diluted in long texts.

Labels apply to whole documents, in which most words are harmless. The toxic dictionary is
therefore trained only on the windows that distinguish toxic documents from ordinary ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from filingdesk.llm.tables import sanitize_text
from filingdesk.llm.tasks import (
    Columns,
    WordCache,
    WorkerLocal,
    block_slices,
    map_blocks,
)
from filingdesk.llm.words import Words, run_starts, split_words
from filingdesk.operators.joins import sparse_join
from filingdesk.workspace import materialize_table

REJECTION_THRESHOLD = 0.3
TRAINING_WINDOWS = 30_000
DICTIONARY_BYTES = 256 << 10

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_WINDOW_BYTES = 32
_TOP_K_WINDOWS = 3
_AFFINITY_LEVELS = tuple(step / 20 for step in range(21))
_NUM_FOLDS = 4
# A window is toxic if at least this fraction of the documents containing it are toxic, and the
# result is significant at this level.
_MIN_PURITY = 0.9
_SIGNIFICANCE_LEVEL = 1e-3
# Zstandard stores very short inputs uncompressed. Zero padding forces it to search for matches.
_PADDING = bytes(24)
_COMPRESSION_LEVEL = 6
_WORD_CACHE_SIZE = 600_000


@dataclass(frozen=True)
class ToxicityModel:
    """Trained compression dictionaries, affinity threshold and logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    threshold: float
    weights: tuple[float, ...]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_windows: int = TRAINING_WINDOWS
) -> ToxicityModel:
    """Train and calibrate a model on all ``documents`` whose ``toxic`` label is 0 or 1.

    Null labels and texts without words are ignored. Conflicting labels resolve to toxic. Duplicates
    and most near-duplicates count once during window selection. If there are no toxic examples,
    as with empty input, every score stays below ``REJECTION_THRESHOLD``.

    Args:
        max_windows: Maximum number of training windows per dictionary, most frequent first.
    """
    doc_labels = materialize_table(
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = sparse_join(
        documents.select("doc_id", sanitize_text()), doc_labels, ["doc_id"]
    )
    toxic, ordinary = _train_dictionaries(_count_windows(examples), max_windows)
    threshold, weights = _calibrate(
        _score_out_of_fold(examples, toxic[:_NUM_FOLDS], ordinary)
    )
    return ToxicityModel(toxic[_NUM_FOLDS], ordinary, threshold, weights)


def toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    """Return a column with the probability that each document's ``text`` is toxic.

    The score depends only on the text, so duplicate rows get the same score. Long texts are not
    truncated. Text that is null or has no words scores 0.
    """
    scorer = WorkerLocal(
        documents.sparkSession,
        _Scorer,
        model.toxic_dictionary,
        model.ordinary_dictionary,
    )

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = np.zeros(len(texts))
            for block_slice in block_slices(texts):
                words = split_words(texts[block_slice], _SEPARATOR_PATTERN)
                evidence = scorer.get().evidence(words, len(texts[block_slice]))
                logits = _build_features(evidence, model.threshold) @ model.weights
                scores[block_slice] = _sigmoid(logits) * (evidence[:, -1] > 0)
            yield pa.array(scores)

    return F.arrow_udf(score, "double")(sanitize_text())


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    rejection_threshold: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Filter ``documents`` to rows with a toxicity score below ``rejection_threshold``."""
    return documents.filter(toxicity_score(documents, model) < rejection_threshold)


def _count_windows(examples: DataFrame) -> DataFrame:
    """Estimate each word's ``toxic`` and ``ordinary`` document frequencies, as per-fold arrays."""

    def extract_words(block: pa.RecordBatch) -> Columns:
        words = split_words(block["text"], _SEPARATOR_PATTERN)
        rows, codes, _ = words.frequencies()
        min_hashes = _compute_similarity_hashes(words, len(block))
        return words.distinct.take(codes), block["toxic"].take(rows), min_hashes[rows]

    def counts_by_fold(toxic: int) -> Column:
        masks = [
            (F.col("toxic") == toxic) & (F.col("fold") == fold)
            for fold in range(_NUM_FOLDS)
        ]
        return F.array(
            *[F.sum(F.when(mask, F.col("uses")).otherwise(0)) for mask in masks]
        )

    windows = F.regexp_extract_all("word", F.lit(f".{{1,{_WINDOW_BYTES}}}"), 0)
    return materialize_table(
        map_blocks(
            examples, "text", extract_words, "word STRING, toxic INT, family BIGINT"
        )
        .groupBy("word", "toxic", (F.col("family") % _NUM_FOLDS).alias("fold"))
        .agg(F.approx_count_distinct("family", 0.2).alias("uses"))
        .withColumn("word", F.explode(windows))
        .groupBy("word")
        .agg(counts_by_fold(1).alias("toxic"), counts_by_fold(0).alias("ordinary"))
    )


def _compute_similarity_hashes(words: Words, num_texts: int) -> np.ndarray:
    """Compute a MinHash per text, so that duplicates and most near-duplicates share a fold."""
    rows, hashes = words.shingles(5)
    starts = run_starts(rows)
    min_hashes = np.zeros(num_texts, np.int64)
    min_hashes[rows[starts]] = np.minimum.reduceat(hashes, starts) >> np.uint64(1)
    return min_hashes


def _train_dictionaries(
    counts: DataFrame, max_windows: int
) -> tuple[list[bytes], bytes]:
    """Train a toxic dictionary per held-out fold, one on all folds, and the ordinary dictionary."""

    def doc_freq(column: str, holdout: int = _NUM_FOLDS) -> Column:
        return sum(F.col(column)[fold] for fold in range(_NUM_FOLDS) if fold != holdout)

    n_toxic, n_ordinary = counts.agg(
        F.sum(doc_freq("toxic")), F.sum(doc_freq("ordinary"))
    ).first()
    base_rate = (1 + (n_toxic or 0)) / (2 + (n_toxic or 0) + (n_ordinary or 0))
    min_support = max(2, math.log(_SIGNIFICANCE_LEVEL, base_rate))

    def is_toxic(holdout: int) -> Column:
        toxic = doc_freq("toxic", holdout)
        return (toxic >= min_support) & (
            toxic >= _MIN_PURITY * (toxic + doc_freq("ordinary", holdout))
        )

    fold_flags = F.array(*map(is_toxic, range(_NUM_FOLDS + 1)))
    is_candidate = F.array_contains(fold_flags, True)
    toxic = _collect_top_words(
        counts.filter(is_candidate), doc_freq("toxic"), max_windows, fold_flags
    )
    ordinary = _collect_top_words(
        counts.filter(~is_candidate), doc_freq("ordinary"), max_windows
    )
    return (
        [
            _train_dictionary([word for word, flags in toxic if flags[fold]])
            for fold in range(_NUM_FOLDS + 1)
        ],
        _train_dictionary([word for (word,) in ordinary]),
    )


def _collect_top_words(
    words: DataFrame, freq: Column, limit: int, *extra_cols: Column
) -> list[Row]:
    """Collect the most frequent words.

    A histogram determines a frequency cutoff first, so tasks don't each send a full top-k list.
    """
    bucket = F.floor(8 * F.log2(freq))
    cutoff, cumulative_count = 0, 0
    for cutoff, count in sorted(
        words.filter(freq > 0).groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count >= limit:
            break
    ranked = words.filter(bucket >= cutoff).orderBy(freq.desc(), "word")
    return ranked.limit(limit).select("word", *extra_cols).collect()


def _train_dictionary(words: Sequence[str]) -> bytes:
    """Train a dictionary on the windows of ``words``, placing the most frequent last."""
    windows = [f" {word} ".encode() for word in reversed(words)]
    # Add filler samples: the trainer requires several and drops the end of the last one.
    samples = [*windows, *[b"\n" * 8] * 8]
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=8192, d=8, split_point=1.0
    )
    return dictionary.as_bytes()


def _score_out_of_fold(
    examples: DataFrame, toxic: Sequence[bytes], ordinary: bytes
) -> np.ndarray:
    """Score each example with its out-of-fold dictionary and return (label, count, evidence) rows.

    Evidence is quantized, which limits the result to a few tens of thousands of distinct rows.
    """
    scorers = [
        WorkerLocal(
            examples.sparkSession,
            _Scorer,
            content,
            ordinary,
            _WORD_CACHE_SIZE // _NUM_FOLDS,
        )
        for content in toxic
    ]

    def score(block: pa.RecordBatch) -> Columns:
        words = split_words(block["text"], _SEPARATOR_PATTERN)
        folds = _compute_similarity_hashes(words, len(block))[words.rows] % _NUM_FOLDS
        evidence = np.zeros((len(block), _TOP_K_WINDOWS + 1))
        for fold, scorer in enumerate(scorers):
            held_out = Words(
                words.distinct, words.codes[folds == fold], words.rows[folds == fold]
            )
            evidence += scorer.get().evidence(held_out, len(block))
        return block["toxic"], evidence.tolist()

    scored = map_blocks(examples, "text", score, "toxic INT, evidence ARRAY<DOUBLE>")
    histogram = (
        scored.filter(F.element_at("evidence", -1) > 0)
        .groupBy("toxic", "evidence")
        .count()
    )
    rows = sorted(
        [label, count, *evidence] for label, evidence, count in histogram.collect()
    )
    return np.array(rows, float).reshape(-1, _TOP_K_WINDOWS + 3)


def _calibrate(histogram: np.ndarray) -> tuple[float, tuple[float, ...]]:
    """Return the threshold and weights that minimize regularized log loss on held-out labels."""
    labels = histogram[:, 0]
    counts = histogram[:, 1]
    evidence = histogram[:, 2:]
    fits = [
        (
            *_fit_logistic(_build_features(evidence, threshold), labels, counts),
            threshold,
        )
        for threshold in _AFFINITY_LEVELS[:-2]
    ]
    _, weights, threshold = min(fits)
    return threshold, weights


def _build_features(evidence: np.ndarray, threshold: float) -> np.ndarray:
    """Build the features: an intercept, each top window's excess over the threshold, and log size.

    The size feature is zero unless at least one window of the text exceeds the threshold.
    """
    excess = np.maximum(evidence[:, :-1] - threshold, 0) / (1 - threshold)
    log_size = evidence[:, -1] / 10 * (excess[:, 0] > 0)
    return np.column_stack([np.ones(len(evidence)), excess, log_size])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression regularized towards low toxicity; return its loss and weights."""
    l2_penalty = 0.02
    prior = -3.0 * np.eye(features.shape[1])[0]
    weights = prior
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        weights = weights - step / max(1, np.abs(step).max())
    logits = features @ weights
    loss = counts @ (np.logaddexp(0, logits) - labels * logits)
    return loss + l2_penalty / 2 * np.sum((weights - prior) ** 2), tuple(
        weights.tolist()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _Compressor:
    """Measures a window's compressed size with one dictionary, minus that of an empty window."""

    def __init__(self, content: bytes) -> None:
        # In raw content mode both dictionaries encode literals identically, so only matches differ.
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data=dictionary
        ).compress
        self._frame = len(self._compress(b"  " + _PADDING))

    def length(self, window: bytes) -> int:
        return max(0, len(self._compress(window + _PADDING)) - self._frame)


def _affinity(toxic: _Compressor, ordinary: _Compressor, word: bytes) -> float:
    """Return the maximum affinity over a word's windows, rounded to the nearest 0.05."""
    padded = b" " + word + b" "
    stride = _WINDOW_BYTES // 2
    max_affinity = 0
    for start in range(0, max(1, len(padded) - stride), stride):
        window = padded[start : start + _WINDOW_BYTES]
        if length := ordinary.length(window):
            max_affinity = max(
                max_affinity, (length - toxic.length(window)) / (length + 1)
            )
    return _AFFINITY_LEVELS[round(20 * max_affinity)]


class _Scorer:
    """Scores text windows by comparing their compressed sizes under the two dictionaries."""

    def __init__(
        self, toxic: bytes, ordinary: bytes, cache_size: int = _WORD_CACHE_SIZE
    ) -> None:
        affinity = partial(_affinity, _Compressor(toxic), _Compressor(ordinary))
        self._affinities = WordCache(affinity, cache_size)

    def evidence(self, words: Words, num_texts: int) -> np.ndarray:
        """Return each text's top-k distinct word affinities and log2-scaled distinct word count."""
        rows, codes, _ = words.frequencies()
        used_codes = np.flatnonzero(np.bincount(codes))
        encoded = (
            words.distinct.take(used_codes)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        affinities = np.zeros(len(words.distinct))
        affinities[used_codes] = np.fromiter(
            map(self._affinities.__getitem__, encoded), float
        )
        ranked = affinities[codes[np.argsort(2 * rows - affinities[codes])]]
        word_counts = np.bincount(rows, minlength=num_texts)
        ranks = np.arange(len(rows)) - (np.cumsum(word_counts) - word_counts)[rows]
        is_top_k = ranks < _TOP_K_WINDOWS
        evidence = np.zeros((num_texts, _TOP_K_WINDOWS + 1))
        evidence[rows[is_top_k], ranks[is_top_k]] = ranked[is_top_k]
        evidence[:, -1] = np.ceil(np.log2(word_counts + 1))
        return evidence

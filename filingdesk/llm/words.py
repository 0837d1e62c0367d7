"""Vectorized tokenization of text batches into flat arrays, avoiding per-token Python loops."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, flattened in input order."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as arrays of row index, word code and count."""
        pairs, counts = np.unique(self.rows << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of each shingle of ``width`` consecutive words.

        A text with fewer words yields a single shingle, and a text with no words yields none.
        """
        vocab_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]
        lengths = np.bincount(self.rows)
        remaining = np.cumsum(lengths)[self.rows] - np.arange(len(hashes))
        mixed = np.zeros_like(hashes)
        for offset in range(width):
            mixed = (
                mixed + np.roll(hashes, -offset) * (remaining > offset)
            ) * _HASH_MULTIPLIER
            mixed ^= mixed >> np.uint64(32)
        is_complete = remaining >= np.minimum(lengths, width)[self.rows]
        return self.rows[is_complete], mixed[is_complete]


def split_at_boundaries(texts: Sequence[bytes], boundary_table: np.ndarray) -> Words:
    """Split UTF-8 ``texts`` between each pair of adjacent bytes flagged in ``boundary_table``."""
    end_offsets = np.cumsum([len(text) for text in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table[data[:-1], data[1:]]
    is_boundary[end_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    tokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    token_counts = np.diff(np.searchsorted(offsets, end_offsets), prepend=0)
    return index_words(tokens, np.repeat(np.arange(len(texts)), token_counts))


def split_words(texts: pa.Array, separator: str | None = None) -> Words:
    """Lowercase ``texts`` and split on the ``separator`` regex, or on whitespace by default."""
    lowercased = pc.utf8_lower(texts)
    if separator is None:
        word_lists = pc.utf8_split_whitespace(lowercased)
    else:
        word_lists = pc.split_pattern_regex(lowercased, separator)
    words = word_lists.flatten()
    mask = pc.binary_length(words).to_numpy() > 0
    return index_words(
        words.filter(mask), pc.list_parent_indices(word_lists).to_numpy()[mask]
    )


def run_starts(row_indices: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``row_indices``, which must be non-negative."""
    return np.flatnonzero(np.diff(row_indices, prepend=-1))


def index_words(words: pa.Array, row_indices: np.ndarray) -> Words:
    """Dictionary-encode ``words``; ``row_indices`` identifies the source text of each word."""
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices)

"""Encode and decode text DataFrames with byte-level BPE, without a shuffle.

Token ids are stored in the format that training data loaders memory-map: one binary value per text,
containing little-endian unsigned 32-bit integers.
"""

import base64
import sys
from collections.abc import Callable, Mapping
from functools import cache, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from filingdesk.llm.tables import sanitize_text
from filingdesk.llm.tasks import Columns, WordCache, WorkerLocal, map_blocks
from filingdesk.llm.transducers import MergeTransducer, StreamDecoder
from filingdesk.llm.words import split_at_boundaries

# Standard byte-level pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASCII_SPLIT = regex.compile(SPLIT_PATTERN.encode())
_WORD_CACHE_SIZE = 300_000
_DECODE_CHUNK_SIZE = 4096


class ByteBpe:
    """A byte-level BPE tokenizer for DataFrames.

    Every method returns one row per input row, even if ``doc_id`` is null or duplicated, and reads
    only its documented columns. A null ``text`` or ``token_ids`` is treated as empty. Each match of
    ``SPLIT_PATTERN`` is encoded independently. Special token strings are encoded as ordinary text,
    and nothing is truncated.

    Args:
        ranks_path: Path to a file with one line per token: its base64-encoded bytes and its rank.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        self._codec = WorkerLocal(
            spark, TextCodec, read_ranks(ranks_path), unicode_split()
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode each ``text`` in full and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
        texts = documents.select("doc_id", sanitize_text())
        return self._apply(texts, _encode, "n_tokens BIGINT, token_ids BINARY")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` and return ``doc_id`` and ``text``; invalid input becomes U+FFFD."""
        ids = encoded.select(
            "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
        )
        return self._apply(ids, _decode, "text STRING")

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning the :meth:`encode` columns plus ``decoded``."""
        texts = documents.select("doc_id", sanitize_text())
        return self._apply(
            texts, _round_trip, "n_tokens BIGINT, token_ids BINARY, decoded STRING"
        )

    def _apply(
        self, df: DataFrame, transform: Callable[..., Columns], fields: str
    ) -> DataFrame:
        codec, column = self._codec, df.columns[1]

        def process_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], *transform(codec.get(), batch[column])

        return map_blocks(df, column, process_batch, f"doc_id BIGINT, {fields}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file into a mapping from token bytes to rank, which is also the token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single bytes")
    return ranks


@cache
def unicode_split() -> str:
    """Return ``SPLIT_PATTERN`` limited to the letters and numbers tokenizer libraries recognize.

    The ``regex`` package may use a later Unicode version. Tokenizer libraries treat the newer
    characters as symbols, so models were trained on text that was split that way.
    """
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    pattern = f"(?V1){SPLIT_PATTERN}"
    for category in (r"\p{L}", r"\p{N}"):
        remove_known = normalizers.Replace(Regex(f"{category}+"), "").normalize_str
        new_chars = remove_known("".join(regex.findall(f"{category}+", characters)))
        runs = [
            list(run)
            for _, run in groupby(enumerate(new_chars), lambda x: ord(x[1]) - x[0])
        ]
        if ranges := "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs):
            pattern = pattern.replace(category, f"[{category}--[{ranges}]]")
    return pattern


class TextCodec:
    """A per-worker BPE encoder and decoder."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self._tokens = {rank: token for token, rank in ranks.items()}
        split = regex.compile(pattern).findall
        encode_word = partial(_encode_word, ranks, split, MergeTransducer(ranks))
        self._ids = WordCache(encode_word, _WORD_CACHE_SIZE)
        # A space starts a new pattern match unless it is preceded by whitespace.
        whitespace = regex.findall(r"\s", "".join(map(chr, range(1 << 16))))
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, ord(" ")] = True
        self._may_cut[[char.encode()[-1] for char in whitespace]] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, encoding each distinct word only once."""
        words = split_at_boundaries(texts.cast(pa.binary()).to_pylist(), self._may_cut)
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(self._ids.__getitem__, distinct_words)), pa.binary()
        ).take(words.codes)
        offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")

    def decode(self, packed: bytes) -> str:
        """Decode packed token ids to text. A truncated id is treated as an unknown token."""
        ids = np.frombuffer(packed + b"\xff" * (-len(packed) % 4), "<u4")
        decoder = StreamDecoder(self._tokens)
        chunks = (
            ids[i : i + _DECODE_CHUNK_SIZE].tolist()
            for i in range(0, len(ids), _DECODE_CHUNK_SIZE)
        )
        return "".join([*map(decoder.feed, chunks), decoder.finish()])


def _encode_word(
    ranks: Mapping[bytes, int],
    split: Callable,
    transducer: MergeTransducer,
    word: bytes,
) -> bytes:
    if word.isascii():
        matches = _ASCII_SPLIT.findall(word)
    else:
        matches = map(str.encode, split(word.decode()))
    packed = []
    for match in matches:
        # By rank file convention, an exact vocabulary match is used even if no merges produce it.
        if match in ranks:
            packed.append(ranks[match].to_bytes(4, "little"))
        else:
            ids, state = transducer.feed(match)
            packed += ids, transducer.finish(state)
    return b"".join(packed)


def _encode(codec: TextCodec, texts: pa.Array) -> Columns:
    packed = codec.encode(texts)
    return pc.binary_length(packed).to_numpy() // 4, packed


def _decode(codec: TextCodec, packed: pa.Array) -> Columns:
    return ([codec.decode(ids) for ids in packed.to_pylist()],)


def _round_trip(codec: TextCodec, texts: pa.Array) -> Columns:
    token_counts, packed = _encode(codec, texts)
    return token_counts, packed, *_decode(codec, packed)

"""Tests for byte-level BPE against tiktoken, plus its merge transducer and stream decoder."""

import codecs
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from filingdesk.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    TextCodec,
    read_ranks,
    unicode_split,
)
from filingdesk.llm.queries import BYTE_RANKS, token_round_trips
from filingdesk.llm.tables import vocabulary_path
from filingdesk.llm.transducers import MergeTransducer, StreamDecoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support.compare import read_records
from tests.support.plans import plan_text

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
SHORT_TOKENS = [
    bytes(letters) for length in (2, 3, 4) for letters in product(b"ab", repeat=length)
]


def library_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return library_encoder(ranks)


@pytest.fixture(scope="module")
def codec(ranks):
    return TextCodec(ranks, unicode_split())


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteBpe(spark, vocabulary_path(BYTE_RANKS))


def test_sample_corpus_encoding_matches_tiktoken(spark, sample_dir, expected_ids):
    def compute_count_and_digests(text):
        ids = expected_ids(text)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    result_df = token_round_trips(spark, sample_dir)
    rows = read_records(sample_dir, "documents")
    assert collect_sorted_rows(result_df) == sort_rows(
        (row["doc_id"], *compute_count_and_digests(row["text"])) for row in rows
    )
    assert "Exchange" not in plan_text(result_df)


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 400_000)]),
        (None, "no id"),
        (1, ""),
        (1, ""),
    ]
    encoded_df = vocabulary.encode(documents(spark, rows))
    expected = [(key, expected_ids(text)) for key, text in rows]
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == sort_rows(expected)
    assert collect_sorted_rows(vocabulary.decode(encoded_df)) == sort_rows(
        (key, text or "") for key, text in rows
    )
    assert vocabulary.round_trip(documents(spark, [])).isEmpty()


def test_invalid_token_ids_decode_to_replacement_characters(
    spark, vocabulary, expected_ids
):
    # Synthetic, deliberately corrupted token IDs.
    rows = [(1, None), (2, expected_ids("ok") + b"\xff\xff\xff\x7f"), (3, b"\x01")]
    encoded_df = spark.createDataFrame(
        rows, "doc_id BIGINT, token_ids BINARY"
    ).coalesce(1)
    assert collect_sorted_rows(vocabulary.decode(encoded_df)) == [
        (1, ""),
        (2, "ok\ufffd"),
        (3, "\ufffd"),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\xa0à'st1."), max_size=4))
def test_arbitrary_text_encoding_matches_tiktoken(codec, expected_ids, texts):
    packed_ids = codec.encode(pa.array(texts, pa.string())).to_pylist()
    assert packed_ids == [expected_ids(text) for text in texts]
    assert [codec.decode(ids) for ids in packed_ids] == texts


def test_pre_tokenization_matches_tiktoken_for_every_character():
    # Any byte merges with a preceding letter, digit or symbol, except across a pre-token boundary.
    pairs = map(bytes, product(b"a1!", range(256)))
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(pairs, 256)}
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    texts = [f"a{char}1{char}!{char}" for char in assigned_chars]
    packed_ids = TextCodec(ranks, unicode_split()).encode(pa.array(texts)).to_pylist()
    reference_encode = library_encoder(ranks)
    assert (
        sum(
            ids != reference_encode(text)
            for text, ids in zip(texts, packed_ids, strict=True)
        )
        == 0
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(SHORT_TOKENS), unique=True), st.text("ab", min_size=5))
def test_transducer_handles_arbitrary_ranks_with_cache_eviction(tokens, text):
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    transducer = MergeTransducer(ranks, max_transitions=7)
    state = b""
    ids = b""
    for byte in text.encode():
        emitted, state = transducer.feed(bytes([byte]), state)
        ids += emitted
    assert ids + transducer.finish(state) == library_encoder(ranks, ".+")(text)


@pytest.mark.parametrize("unit", ["a", " ", "=-", "internationalisation", "日本"])
def test_transducer_lookahead_is_bounded(ranks, unit):
    transducer, state = MergeTransducer(ranks), b""
    max_token_length = max(map(len, ranks))
    for byte in unit.encode() * 2000:
        _, state = transducer.feed(bytes([byte]), state)
        assert len(state) <= 2 * max_token_length


@given(st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)))
def test_incremental_decoding_matches_batch_decoding(chunks):
    data = b"".join(chunks)
    decoder = StreamDecoder({byte: token for token, byte in SINGLE_BYTES.items()})
    text = "".join(decoder.feed([byte]) for byte in data) + decoder.finish()
    assert text == codecs.decode(data, errors="replace")


def test_decoder_emits_character_on_its_final_byte():
    decoder = StreamDecoder({byte: token for token, byte in SINGLE_BYTES.items()})
    assert [decoder.feed([byte]) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]

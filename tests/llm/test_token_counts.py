"""Tests for token counts against reference tokenizers run on the full texts."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import Metaspace

from filingdesk.llm.pre_tokens import JsonModel
from filingdesk.llm.queries import PIECE_MODEL, document_token_counts
from filingdesk.llm.tables import vocabulary_path
from filingdesk.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support.compare import read_records


@pytest.fixture(scope="module")
def sizes():
    processor = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    return lambda text: (len((text or "").encode()), len(processor.encode(text or "")))


def count(df):
    return collect_sorted_rows(count_tokens(df, vocabulary_path(PIECE_MODEL)))


def test_sample_corpus_counts_match_sentencepiece(spark, sample_dir, sizes):
    counts = [
        (row["doc_id"], *sizes(row["text"]))
        for row in read_records(sample_dir, "documents")
    ]
    expected = [(*row, row[-1] > 4096) for row in counts]
    assert any(exceeds_limit for *_, exceeds_limit in expected)
    assert collect_sorted_rows(document_token_counts(spark, sample_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "3000", "10000000"])
def test_edge_case_and_long_text_counts_are_independent_of_broadcast_limit(
    spark, settings, sizes, broadcast_bytes
):
    settings({"spark.filingdesk.broadcastBytes": broadcast_bytes})
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 400_000), prose(2)]))
    assert count(documents(spark, rows)) == sort_rows(
        (key, *sizes(text)) for key, text in rows
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_huggingface(spark, name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    special_token_text = "<|endoftext|><|endoftext|>A <|startoftext|> <|ENDOFTEXT|> cafe\u0301<|endoftext|>"
    rows = list(enumerate([*EDGE_CASE_TEXTS, special_token_text, prose(1, 20_000)]))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    result_df = count_tokens(documents(spark, rows), vocabulary_path(name))
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == sort_rows(
        enumerate(map(len, encodings))
    )


def test_rejects_tokenizers_with_non_additive_counts():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    with pytest.raises(ValueError, match="<mask>"):
        JsonModel(tokenizer.to_str().encode())
    tokenizer.pre_tokenizer = Metaspace(prepend_scheme="first")
    with pytest.raises(ValueError, match="alike"):
        JsonModel(tokenizer.to_str().encode())


def test_sums_counts_for_duplicate_and_null_ids(spark, sizes):
    n_bytes, n_tokens = sizes("ba be")
    docs_df = documents(spark, [(1, "ba be"), (1, "ba be"), (None, "ba be")])
    assert count(docs_df) == [(1, 2 * n_bytes, 2 * n_tokens), (None, n_bytes, n_tokens)]


def test_handles_empty_table_and_null_text(spark):
    assert count(documents(spark, [])) == []
    assert count(documents(spark, [(1, None)])) == [(1, 0, 0)]

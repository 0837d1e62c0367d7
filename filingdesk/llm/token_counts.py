"""Count tokens per document without materializing token ids.

A *pre-token* is a span of text whose boundaries no token can cross, so the token count of a text is
the sum over its pre-tokens. Each distinct pre-token in the corpus is tokenized once, and the counts
are joined back and summed per document.
"""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.llm.pre_tokens import JsonModel, SentencePieceModel
from filingdesk.llm.tables import sanitize_text
from filingdesk.llm.tasks import Columns, WorkerLocal, map_blocks
from filingdesk.operators.joins import broadcast_limit
from filingdesk.workspace import materialize_table

Model = JsonModel | SentencePieceModel


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each document's ``text``.

    BOS and EOS tokens are not counted. Null or empty text has zero bytes and zero tokens. Rows with
    the same ``doc_id``, including null, are summed as one document. There is no text length limit,
    other columns are ignored, and empty input returns no rows.

    Args:
        model_path: Path to a ``.json`` tokenizer or a SentencePiece model with byte fallback.
            Special tokens in the text follow the tokenizer library's default handling.
    """
    model_cls = JsonModel if Path(model_path).suffix == ".json" else SentencePieceModel
    model_bytes = Path(model_path).read_bytes()
    # Validate the model on the driver so an unsupported file doesn't fail in every task.
    model_cls(model_bytes)
    model = WorkerLocal(documents.sparkSession, model_cls, model_bytes)

    def map_with_model(
        df: DataFrame, column: str, func: Callable, schema: str
    ) -> DataFrame:
        return map_blocks(df, column, lambda block: func(model.get(), block), schema)

    texts = documents.select("doc_id", sanitize_text())
    corpus_counts = (
        map_with_model(
            texts, "text", _count_pre_tokens, "pre_token STRING, uses BIGINT"
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
    )
    vocabulary = map_with_model(
        corpus_counts,
        "pre_token",
        _count_pieces,
        "pre_token STRING, uses BIGINT, pieces BIGINT",
    )
    frequencies = map_with_model(
        texts,
        "text",
        _count_pre_tokens_per_document,
        "doc_id BIGINT, pre_token STRING, uses BIGINT, n_bytes BIGINT",
    )
    return _sum_token_counts(frequencies, materialize_table(vocabulary))


def _sum_token_counts(frequencies: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Sum counts per document. To avoid skew, broadcast frequent pre-tokens and shuffle the rest."""
    frequent_df = _select_frequent_pre_tokens(vocabulary).select("pre_token", "pieces")
    unmatched_key = F.when(F.col("pieces").isNull(), F.col("pre_token")).alias(
        "pre_token"
    )
    partial_counts = materialize_table(
        frequencies.join(F.broadcast(frequent_df), "pre_token", "left")
        .groupBy("doc_id", unmatched_key)
        .agg(
            F.sum(F.col("uses") * F.coalesce("pieces", F.lit(1))).alias("amount"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    rare_counts = partial_counts.join(vocabulary, "pre_token").select(
        "doc_id", "n_bytes", F.col("amount") * F.col("pieces")
    )
    return (
        partial_counts.filter(F.col("pre_token").isNull())
        .select("doc_id", "n_bytes", "amount")
        .union(rare_counts)
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("amount").alias("n_tokens"))
    )


def _select_frequent_pre_tokens(vocabulary: DataFrame) -> DataFrame:
    """Select the most frequent pre-tokens that fit in a broadcast, by log2 frequency bucket."""
    bucket = F.floor(F.log2("uses"))
    sizes = (
        vocabulary.groupBy(bucket)
        .agg(F.sum(F.octet_length("pre_token") + 48))
        .collect()
    )
    remaining_bytes = broadcast_limit(vocabulary)
    for bucket_id, size in sorted(sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return vocabulary.filter(bucket > bucket_id)
    return vocabulary


def _count_pre_tokens(model: Model, block: pa.RecordBatch) -> Columns:
    pre_tokens = model.pre_tokens(block["text"])
    return pre_tokens.distinct, np.bincount(pre_tokens.codes)


def _count_pieces(model: Model, block: pa.RecordBatch) -> Columns:
    counts = [model.count(pre_token) for pre_token in block["pre_token"].to_pylist()]
    return block["pre_token"], block["uses"], counts


def _count_pre_tokens_per_document(model: Model, block: pa.RecordBatch) -> Columns:
    """Return one row per (document, pre-token) pair, then one byte-count row per document."""
    pre_tokens = model.pre_tokens(block["text"])
    rows, codes, counts = pre_tokens.frequencies()
    return (
        pa.concat_arrays([block["doc_id"].take(rows), block["doc_id"]]),
        pa.concat_arrays(
            [pre_tokens.distinct.take(codes), pa.nulls(len(block), pa.large_string())]
        ),
        np.pad(counts, (0, len(block))),
        np.pad(pc.binary_length(block["text"]).to_numpy(), (len(rows), 0)),
    )

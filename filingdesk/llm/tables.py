"""Corpus table schemas, readers and helpers shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingdesk.operators.joins import sparse_join
from filingdesk.sources.inputs import table_path
from filingdesk.workspace import materialize_table

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and check required columns, keeping extra columns and source types."""
    df = spark.read.parquet(table_path(data_dir, name))
    if missing := set(StructType.fromDDL(SCHEMAS[name]).names).difference(df.columns):
        raise ValueError(f"the table {name} lacks {', '.join(sorted(missing))}")
    return df


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded_df`` on ``doc_id``."""
    excluded_ids = materialize_table(excluded_df.select("doc_id"))
    return sparse_join(documents, excluded_ids, ["doc_id"], "left_anti")

"""Corpus pipeline: filter toxic, near-duplicate and contaminated documents, then tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. Filter stages return rows of ``docs`` unchanged, including any extra
columns. Documents with no words pass every filter and produce no tokens. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.llm.bpe import ByteBpe
from filingdesk.llm.decontamination import drop_contaminated
from filingdesk.llm.jaccard import drop_near_duplicates
from filingdesk.llm.queries import BYTE_RANKS, training_labels
from filingdesk.llm.tables import read_table, vocabulary_path
from filingdesk.llm.toxicity import drop_toxic, fit_toxicity
from filingdesk.workspace import materialize_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it flags."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with a null id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its packed ``token_ids`` and the SHA-256 of the decoded text."""
    encoded = ByteBpe(spark, vocabulary_path(BYTE_RANKS)).round_trip(docs)
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", "token_ids", digest)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs

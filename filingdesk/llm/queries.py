"""Queries that run each operator on a full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.llm import sharding, toxicity, warc
from filingdesk.llm.bpe import ByteBpe
from filingdesk.llm.chat import render_per_participant
from filingdesk.llm.decontamination import measure_contamination
from filingdesk.llm.embedding_dedup import near_duplicate_vectors
from filingdesk.llm.jaccard import near_duplicates
from filingdesk.llm.tables import read_table, vocabulary_path
from filingdesk.llm.token_counts import count_tokens
from filingdesk.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from filingdesk.operators.joins import broadcast_if_small
from filingdesk.workspace import new_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, vocabulary_path(PIECE_MODEL, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with its loss mask."""
    return render_per_participant(read_table(spark, data_dir, "conversations"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, training_labels(spark, data_dir))
    return documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        toxicity.toxicity_score(documents, model).alias("score"),
    ).withColumn(
        "predicted", (F.col("score") >= toxicity.REJECTION_THRESHOLD).cast("int")
    )


def document_shards(
    spark: SparkSession, data_dir: str, max_bytes: int = sharding.SHARD_BYTES
) -> DataFrame:
    """Write the documents as shards, then return each document's shard and that shard's size."""
    documents = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    shards = sharding.plan_shards(documents, "doc_id", size, max_bytes)
    written = sharding.write_shards(
        documents, "doc_id", shards, new_folder(spark, "shards")
    )
    shard_stats = shards.select(
        "shard", "prefix", F.col("n_bytes").alias("shard_bytes"), "fits"
    )
    return (
        written.select("doc_id", size.alias("n_bytes"), "shard")
        .join(broadcast_if_small(shard_stats, 64), "shard")
        .select("doc_id", "n_bytes", "shard", "prefix", "shard_bytes", "fits")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the text decoded from them."""
    tokenizer = ByteBpe(spark, vocabulary_path(BYTE_RANKS, tokenizer_dir))
    return tokenizer.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, then read back each page's record metadata."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for some word substitutions."""
    documents = read_table(spark, data_dir, "documents")
    return measure_contamination(documents, read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules and templates learned from their verdicts."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)

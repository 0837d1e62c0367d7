"""Tests for extendible hashing against a reference that splits buckets recursively."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from filingdesk.llm.queries import document_shards
from filingdesk.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, collect_sorted_rows
from tests.support.compare import list_data_files, read_records

ROWS = [(key, prose(key, key % 30)) for key in range(1500)]


def build_shard_plan(df, max_bytes):
    return plan_shards(df, "doc_id", F.octet_length("text"), max_bytes)


def reference_split(hashed_rows, max_bytes, prefix=""):
    size = sum(size for _, size in hashed_rows)
    if size <= max_bytes or len({bits for bits, _ in hashed_rows}) == 1:
        return [(prefix, len(hashed_rows), size, size <= max_bytes)]
    return [
        bucket
        for child_prefix in (prefix + "0", prefix + "1")
        for bucket in reference_split(
            [row for row in hashed_rows if row[0].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )
    ]


def hash_bits():
    return F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")


@pytest.mark.usefixtures("spread_out")
def test_splits_only_oversized_buckets_and_assigns_rows_by_hash_prefix(spark):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 2000),
        *[(7, "repeated")] * 700,
        (None, "no key"),
    ]
    docs_df = documents(spark, [*ROWS, *edge_cases])
    hashed_rows = docs_df.select(
        hash_bits(), F.zeroifnull(F.octet_length("text"))
    ).collect()
    shards_df = build_shard_plan(docs_df, 400)
    expected = reference_split(hashed_rows, 400)
    assert (
        sorted(collect_sorted_rows(shards_df, "prefix", "n_rows", "n_bytes", "fits"))
        == expected
    )
    assert max(len(prefix) for prefix, *_ in expected) > 8
    assert sum(not fits for *_, fits in expected) == 3

    assignments = collect_sorted_rows(
        assign_shards(docs_df, "doc_id", shards_df), "shard", hash_bits()
    )
    assert all(f"1{bits}".startswith(f"{shard:b}") for shard, bits in assignments)
    planned_counts = collect_sorted_rows(
        shards_df.filter("n_rows > 0"), "shard", "n_rows"
    )
    assert Counter(shard for shard, _ in assignments) == dict(planned_counts)


def test_adding_rows_splits_shards_but_never_merges_them(spark):
    old_prefixes, new_prefixes = (
        tuple(
            prefix
            for (prefix,) in collect_sorted_rows(
                build_shard_plan(documents(spark, rows), 9000), "prefix"
            )
        )
        for rows in (ROWS[:500], ROWS)
    )
    assert len(old_prefixes) < len(new_prefixes)
    assert all(prefix.startswith(old_prefixes) for prefix in new_prefixes)


@pytest.mark.parametrize("content", [ROWS[:300], []])
def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path, content):
    docs_df = documents(spark, content)
    shards_df = build_shard_plan(docs_df, 9000)
    written_df = write_shards(docs_df, "doc_id", shards_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        docs_df.drop("shard")
    )
    assert len(list_data_files(tmp_path)) == shards_df.filter("n_rows > 0").count()


@pytest.mark.parametrize(
    "text", ["'the same text'", "format_string('text no. %04d', id)"]
)
def test_skewed_key_is_written_by_multiple_tasks(spark, settings, tmp_path, text):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(3000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id",
        f"{text} AS text",
        "map(1, 2) AS bucket",
        "0 AS part",
    )
    shards_df = build_shard_plan(docs_df, 1000)
    written_df = write_shards(docs_df, "doc_id", shards_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(shards_df.filter("NOT fits"), "n_rows", "n_parts") == [
        (1000, 13)
    ]
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "part"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "part")
    rows_per_file = Counter(
        collect_sorted_rows(written_df.filter("doc_id = -1"), F.input_file_name())
    )
    assert len(rows_per_file) > 2
    assert max(rows_per_file.values()) < 600


def test_sample_corpus_shards_stay_within_size_limit(spark, sample_dir):
    rows = document_shards(spark, sample_dir, max_bytes=200_000).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.n_bytes
    assert len(rows) == len(read_records(sample_dir, "documents"))
    assert all(
        row.fits and row.shard_bytes == shard_sizes[row.shard] <= 200_000
        for row in rows
    )

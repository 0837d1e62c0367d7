"""Tests comparing size-aware joins with standard Spark joins under each join strategy."""

import pytest
from pyspark.sql import functions as F

from filingdesk.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    _bloom_filter,
    broadcast_if_small,
    sparse_join,
)
from filingdesk.workspace import materialize_table
from tests.support.plans import plan_text


@pytest.fixture(scope="module")
def stored(spark):
    """Return a table with two rows for every tenth key in [-2000, 2000), plus one null key."""
    key_col = F.when(F.col("id") < 800, F.col("id") % 400 * 10 - 2000).alias("key")
    return materialize_table(
        spark.range(801).select(key_col, F.col("id").alias("figure"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "broadcasts", "filters"),
    [(10**6, True, False), (4000, True, True), (99, False, False)],
)
def test_each_sparse_join_strategy_matches_standard_join(
    spark, settings, stored, how, limit, broadcasts, filters
):
    settings(
        {
            BROADCAST_LIMIT_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    key_col = F.when(F.col("id") % 3 == 0, 70).when(
        F.col("id") % 7 > 0, F.col("id") - 3000
    )
    left_df = spark.range(6000).select(
        F.col("id").alias("block"), key_col.cast("int").alias("key")
    )
    result = sparse_join(left_df, stored, ["key"], how)
    plan = plan_text(result)
    assert ("BroadcastExchange" in plan, "word0" in plan) == (broadcasts, filters)
    assert result.columns == (
        left_df.columns if how == "left_anti" else ["key", "block", "figure"]
    )
    expected = left_df.join(stored, "key", how).select(*result.columns)
    assert sorted(result.collect(), key=repr) == sorted(expected.collect(), key=repr)


@pytest.mark.parametrize("limit", ["4000", "99"])
def test_exploded_rows_are_never_broadcast(spark, settings, stored, limit):
    settings({BROADCAST_LIMIT_SETTING: limit})
    left_df = spark.range(2).select(
        F.explode(F.sequence("id", F.lit(10**6))).alias("key")
    )
    plan = plan_text(sparse_join(left_df, stored, ["key"]))
    assert "SortMergeJoin Inner" in plan
    assert "BuildLeft" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BuildRight"), ("4000", "SortMergeJoin")]
)
def test_broadcasts_only_tables_within_size_limit(spark, settings, stored, limit, join):
    settings({BROADCAST_LIMIT_SETTING: limit})
    left_df = spark.range(2).select(
        F.explode(F.sequence("id", F.lit(10**6))).alias("key")
    )
    assert join in plan_text(left_df.join(broadcast_if_small(stored), "key"))


def test_bloom_filter_has_low_false_positive_rate(spark, stored):
    absent_keys = spark.range(10_000, 110_000)
    bloom, might_contain = _bloom_filter(stored, "key", 50, absent_keys["id"])
    assert bloom.count() <= 50
    assert absent_keys.join(bloom, might_contain, "left_semi").count() < 200


def test_sparse_join_rejects_full_outer_join(stored):
    with pytest.raises(ValueError, match="full"):
        sparse_join(stored, stored, ["key"], "full")

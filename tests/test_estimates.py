"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from filingdesk.plans.reports import estimates
from tests.support.compare import read_records, to_records
from tests.support.rows import day


def read_groups(data_dir, key_fn):
    groups = defaultdict(list)
    for row in read_records(data_dir, "insider_trades"):
        groups[key_fn(row)].append(row)
    return groups


def month_of(row):
    return row["notification_date"].date().replace(day=1)


def test_active_counts(spark, data_dir):
    trades_by_day = read_groups(data_dir, lambda row: row["notification_date"].date())
    result = to_records(estimates.approx_active_insiders(spark, data_dir))
    assert sorted(row["notification_day"] for row in result) == sorted(trades_by_day)
    for row in result:
        window_trades = [
            t
            for d in trades_by_day
            if 0 <= (row["notification_day"] - d).days < 30
            for t in trades_by_day[d]
        ]
        assert row["transaction_count"] == len(window_trades)
        for column in ("owner", "ticker"):
            exact_count = len({t[column] for t in window_trades} - {""})
            assert abs(row[f"active_{column}s"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_value_quantiles(spark, data_dir):
    groups = read_groups(data_dir, lambda row: (month_of(row), row["transaction_type"]))
    result = to_records(estimates.approx_value_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        values = sorted(
            t["value"] for t in groups[row["filing_month"], row["transaction_type"]]
        )
        count = len(values)
        tolerance = 0.002 * len(values) + 1
        assert row["transaction_count"] == count
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_heavy_hitters(spark, data_dir):
    result = to_records(estimates.approx_heavy_hitters(spark, data_dir))
    for month, trades in read_groups(data_dir, month_of).items():
        exact_counts = Counter(
            (kind, row[kind]) for row in trades for kind in ("ticker", "owner")
        )
        heavy_hitters = {
            (r["item_kind"], r["item"]): r for r in result if r["filing_month"] == month
        }
        assert {
            item for item in exact_counts if exact_counts[item] >= 0.005 * len(trades)
        } <= heavy_hitters.keys()
        for item, row in heavy_hitters.items():
            assert row["month_rows"] == len(trades)
            assert exact_counts[item] >= 0.004 * len(trades)
            assert abs(row["estimated_rows"] - exact_counts[item]) <= 0.001 * len(
                trades
            )


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    num_rows, id_col = 400_000, F.col("id")
    trades_df = spark.range(num_rows).select(
        F.lit(day("2024-06-24")).alias("notification_day"),
        F.lit("Buy").alias("transaction_type"),
        F.when(id_col % 200 == 0, "JUST_HEAVY")
        .otherwise(id_col.cast("string"))
        .alias("ticker"),
        id_col.cast("string").alias("owner"),
        (id_col + 2**60).alias("value"),
    )
    assert (
        abs(
            estimates.estimate_active_counts(trades_df).first().active_owners - num_rows
        )
        <= 0.05 * num_rows
    )
    assert (
        abs(
            estimates.estimate_value_quantiles(trades_df).first().p90
            - 2**60
            - 0.9 * num_rows
        )
        <= 0.002 * num_rows
    )
    (heavy_hitter,) = estimates.find_heavy_hitters(trades_df).collect()
    assert heavy_hitter.item == "JUST_HEAVY"
    assert abs(heavy_hitter.estimated_rows - num_rows / 200) <= 0.001 * num_rows

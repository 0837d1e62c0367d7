"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.trades import filing_month, sum_columns
from filingdesk.operators.calendar import trailing_window
from filingdesk.sources.inputs import read_trades

ACTIVE_DAYS = 30
# With 2**14 registers, distinct counts have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This size keeps the normalized rank error under 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

HEAVY_SHARE = 0.005
# Tracking this many items limits the count error to 0.025% of the rows.
TRACKED_ITEMS = 10_000
_COUNT_ERROR = 0.00025


def estimate_active_counts(trades: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Estimate distinct owners and tickers in a trailing window from daily HyperLogLog sketches."""
    source_cols = {"active_owners": "owner", "active_tickers": "ticker"}
    sketches = trades.groupBy("notification_day").agg(
        F.count("*").alias("transaction_count"),
        *(
            F.hll_sketch_agg(F.nullif(source, F.lit("")), DISTINCT_SKETCH_BITS).alias(
                name
            )
            for name, source in source_cols.items()
        ),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in source_cols
    ]
    return trailing_window(
        sketches,
        [],
        "notification_day",
        days,
        [*sum_columns("transaction_count"), *estimates],
    )


def estimate_value_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate quantiles of ``value`` per month and type, returning only observed values.

    A KLL sketch preserves 64-bit integers, whereas ``percentile_approx`` casts them to doubles.
    """
    sketch = F.kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE)
    return trades.groupBy(filing_month(), "transaction_type").agg(
        F.count("*").alias("transaction_count"),
        *(
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank)).alias(name)
            for name, rank in QUANTILES.items()
        ),
    )


def find_heavy_hitters(trades: DataFrame) -> DataFrame:
    """Find the tickers and owners with at least ``HEAVY_SHARE`` of a month's trades.

    The threshold is lowered by the sketch's maximum error to avoid false negatives.
    """
    min_share = HEAVY_SHARE - _COUNT_ERROR
    max_items = int(1 / (min_share - _COUNT_ERROR))

    def approx_top_items(name: str) -> Column:
        return F.call_function(
            "approx_top_k", F.col(name), F.lit(max_items), F.lit(TRACKED_ITEMS)
        )

    kinds = ["ticker", "owner"]
    monthly_top_items = trades.groupBy(filing_month()).agg(
        F.map_from_arrays(F.lit(kinds), F.array(*map(approx_top_items, kinds))).alias(
            "leaders"
        ),
        F.count("*").alias("month_rows"),
    )
    return (
        monthly_top_items.select("*", F.explode("leaders").alias("item_kind", "items"))
        .select("*", F.inline("items").alias("item", "estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("month_rows") * min_share)
        .select("filing_month", "item_kind", "item", "estimated_rows", "month_rows")
    )


def approx_active_insiders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 30-day active insider and company counts for each filing day."""
    return estimate_active_counts(read_trades(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade values per month and type."""
    return estimate_value_quantiles(read_trades(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers and insiders that account for a large share of each month's trades."""
    return find_heavy_hitters(read_trades(spark, data_dir))

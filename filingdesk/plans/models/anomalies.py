"""Score trade anomalies by how far size, price and timing deviate from peer group baselines."""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.trades import filing_delay, is_priced, trade_day
from filingdesk.operators.joins import lookup_join
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize_table

PEER_GROUPS = {
    "company": ["ticker"],
    "insider": ["ticker", "owner"],
    "season": ["ticker", "trade_month"],
}


@dataclass(frozen=True)
class Measure:
    """A log-scaled trade feature used for anomaly scoring.

    Attributes:
        peers: Peer groups that refine the market-wide baseline, from broadest to narrowest.
        inertia: Prior weight, in trades, for shrinking a group's mean toward the broader mean.
        min_spread: Floor on the standard deviation, so small differences never score as
            anomalous even when peer variance is very low.
    """

    name: str
    peers: tuple[str, ...]
    inertia: float
    min_spread: float


MEASURES = (
    Measure("size", ("company", "insider"), inertia=3, min_spread=0.25),
    Measure("price", ("company", "season"), inertia=0.05, min_spread=0.05),
    Measure("timing", ("company", "insider"), inertia=3, min_spread=0.25),
)

# Prior weight, in trades, for shrinking a group's variance toward the broader variance.
_SPREAD_PRIOR_WEIGHT = 2
# Clip z-scores to this magnitude when estimating covariance. Otherwise, a few extreme prices
# would mask all other price outliers.
_MAX_USUAL_DEVIATION = 4
_RIDGE = 0.01


def compute_anomaly_scores(trades: DataFrame) -> DataFrame:
    """Compute each trade's z-scores, combined anomaly score and most anomalous feature.

    Size and filing delay are compared with the insider's other trades in the company, and price
    with the company's other trades that month. Estimates for small groups shrink toward the
    company and then the market. Peer statistics are leave-one-out, so an outlier cannot mask
    itself. The score is the Mahalanobis distance of the three z-scores; missing ones count as 0.
    """
    features = trades.select(
        "id",
        "ticker",
        "owner",
        F.trunc(trade_day(), "month").alias("trade_month"),
        F.asinh("value").alias("size"),
        F.when(is_priced(), F.log("cost")).alias("price"),
        F.asinh(filing_delay()).alias("timing"),
    )
    market_stats = features.agg(
        *(F.array(F.avg(m.name), F.var_pop(m.name)) for m in MEASURES)
    ).first()

    with_peer_stats = features
    for group, keys in PEER_GROUPS.items():
        aggs = [
            _moments(m.name).alias(f"{group}_{m.name}")
            for m in MEASURES
            if group in m.peers
        ]
        with_peer_stats = lookup_join(
            with_peer_stats, features.groupBy(*keys).agg(*aggs), keys
        )

    z_columns = [f"{measure.name}_z" for measure in MEASURES]
    z_scores = (
        _deviation(measure, mean or 0.0, variance or 0.0).alias(name)
        for name, measure, (mean, variance) in zip(
            z_columns, MEASURES, market_stats, strict=True
        )
    )
    scored = materialize_table(
        with_peer_stats.select("id", "ticker", "owner", *z_scores)
    )
    abs_z_scores = F.array(*map(F.abs, z_columns))
    max_pos = F.array_position(abs_z_scores, F.array_max(abs_z_scores)).cast("int")
    return scored.select(
        "*",
        _mahalanobis(scored, z_columns).alias("anomaly_score"),
        F.element_at(F.lit([measure.name for measure in MEASURES]), max_pos).alias(
            "main_factor"
        ),
    )


def _moments(name: str) -> Column:
    value = F.col(name)
    return F.struct(
        F.count(value).alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    )


def _deviation(measure: Measure, market_mean: float, market_variance: float) -> Column:
    value = F.col(measure.name)
    mean = F.lit(market_mean)
    variance = F.lit(market_variance)
    for group in measure.peers:
        moments = F.col(f"{group}_{measure.name}")
        peer_count = moments["n"] - 1
        total = moments["sum"] - value
        sum_sq_dev = (
            moments["squares"]
            - value * value
            - total * total / F.greatest(peer_count, F.lit(1))
        )
        dof = F.greatest(peer_count - 1, F.lit(0))
        mean = (total + mean * measure.inertia) / (peer_count + measure.inertia)
        variance = (sum_sq_dev + variance * _SPREAD_PRIOR_WEIGHT) / (
            dof + _SPREAD_PRIOR_WEIGHT
        )
    stddev = F.sqrt(F.greatest(variance, F.lit(measure.min_spread**2)))
    return F.zeroifnull((value - mean) / stddev)


def _mahalanobis(df: DataFrame, columns: list[str]) -> Column:
    limit = F.lit(_MAX_USUAL_DEVIATION)
    clipped = [F.greatest(-limit, F.least(name, limit)) for name in columns]
    moments = df.agg(
        *(F.zeroifnull(F.avg(a * b)) for a, b in product(clipped, repeat=2))
    ).first()
    covariance = np.reshape(list(moments), (len(columns), -1)) + _RIDGE * np.eye(
        len(columns)
    )
    weights = np.linalg.inv(covariance).ravel().tolist()
    terms = zip(product(map(F.col, columns), repeat=2), weights, strict=True)
    squared_distance = sum(a * b * weight for (a, b), weight in terms)
    return F.sqrt(F.greatest(squared_distance, F.lit(0.0)))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a combined size, price and timing anomaly score for each trade."""
    return compute_anomaly_scores(read_trades(spark, data_dir))

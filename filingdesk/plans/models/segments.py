"""Segment insiders by trade frequency, buy/sell mix and trade size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.trades import is_buy, is_buy_or_sale
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize

SEGMENTS = 6

# A standard deviation below this is treated as floating-point noise in a constant feature.
_MIN_SPREAD = 1e-9
# Retry k-means if a cluster is empty or the unexplained variance ratio exceeds this threshold.
_UNEXPLAINED_SHARE = 0.35
_INIT_MODES = ("k-means||", "k-means||", "random", "random", "random")


def segment_owners(trades: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return each owner's trading profile and k-means segment, numbered by increasing activity."""
    profiles = materialize(
        trades.filter(is_buy_or_sale() & (F.col("value") > 0) & (F.col("owner") != ""))
        .groupBy("owner")
        .agg(
            F.count("*").alias("transaction_count"),
            F.avg(is_buy().cast("int")).alias("buy_share"),
            F.avg(F.log("value")).alias("mean_log_value"),
        )
    )
    features = _standardise(
        profiles,
        [F.log("transaction_count"), F.col("buy_share"), F.col("mean_log_value")],
    )
    distances = F.array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            )
            for centroid in sorted(_fit_centroids(profiles, features, num_segments))
        )
    ).cast("array<double>")
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_cluster.cast("int"))


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    moments = df.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    return [
        (col - mean) / stddev if stddev and stddev > _MIN_SPREAD else F.lit(0.0)
        for col, (mean, stddev) in zip(features, moments, strict=True)
    ]


def _fit_centroids(df: DataFrame, features: list[Column], k: int) -> list[list[float]]:
    """Fit k-means centroids to the distinct feature vectors, weighted by owner count."""
    points = materialize(df.groupBy(F.array(*features).alias("point")).count())
    if len(sample := points.take(k + 1)) <= k:
        return [row.point for row in sample]

    weighted_points = points.select(array_to_vector("point").alias("features"), "count")
    total_sum_squares = df.agg(
        F.sum(sum(feature**2 for feature in features))
    ).first()[0]
    attempts = []
    for seed, init_mode in enumerate(_INIT_MODES):
        kmeans = KMeans(
            k=k, weightCol="count", initMode=init_mode, seed=seed, maxIter=50, tol=0.01
        )
        model = kmeans.fit(weighted_points)
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / total_sum_squares
        attempts.append(
            (num_empty, unexplained_ratio, [c.tolist() for c in model.clusterCenters()])
        )
        if not num_empty and unexplained_ratio <= _UNEXPLAINED_SHARE:
            break
    return min(attempts)[-1]


def insider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster insiders into six segments by trade frequency, buy/sell mix and trade size."""
    return segment_owners(read_trades(spark, data_dir))

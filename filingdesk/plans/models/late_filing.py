"""Predict late filings from the filing history of the company, insider and role."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.trades import (
    FILING_DEADLINE_WEEKDAYS,
    filing_delay,
    sum_columns,
)
from filingdesk.operators.joins import lookup_join
from filingdesk.plans.models.logistic import (
    fit_log_odds,
    log_odds,
    sigmoid,
    calibrate_log_odds,
)
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize

DEFAULT_CUTOFF = date(2024, 10, 1)
FOLDS = 10
# Prior weight, in trades, for smoothing a group's late rate toward the broader rate.
PRIOR_WEIGHT = 6
DEFAULT_MAX_WEIGHT = 20

_FILER_KEYS = ["ticker", "owner", "relationship"]
_TARGET_ENCODING_KEYS = {
    "ticker": ["ticker"],
    "position": ["ticker", "owner"],
    "role": ["relationship"],
}
_SCORED_FOLD = -1


def predict_late_probabilities(
    trades: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    max_weight: int | None = DEFAULT_MAX_WEIGHT,
) -> DataFrame:
    """Train on trades filed before ``cutoff`` and return predictions and labels for the rest.

    Predictions use only ticker, owner and role, and are calibrated to the historical late rate.
    Training uses out-of-fold target encoding with folds grouped by filing, which prevents label
    leakage from a trade or the rest of its filing.

    Args:
        max_weight: See :func:`late_filing_model`.
    """
    is_training = F.col("notification_day") < F.lit(cutoff)
    is_late = filing_delay() > FILING_DEADLINE_WEEKDAYS
    fold = F.when(is_training, F.pmod(F.hash("url", "transaction_date"), F.lit(FOLDS)))
    is_holdout = F.col("fold") == _SCORED_FOLD
    late_rate = F.col("late") / F.col("trades")
    counts = materialize(
        trades.groupBy(*_FILER_KEYS, fold.otherwise(_SCORED_FOLD).alias("fold"))
        .agg(
            F.count("*").alias("trades"),
            F.count_if(is_training & is_late).alias("late"),
        )
        .withColumn(
            "weight",
            F.when(is_holdout, 0).otherwise(F.least("trades", F.lit(max_weight))),
        )
        .withColumn("late_weight", F.col("weight") * late_rate)
    )
    smoothed_rate = F.coalesce((F.sum("late") + 1) / (F.sum("trades") + 2), F.lit(0.5))
    base_rate = counts.filter(~is_holdout).agg(smoothed_rate).first()[0]

    filers = counts
    for name, keys in _TARGET_ENCODING_KEYS.items():
        filers = lookup_join(
            filers, _out_of_fold_totals(counts, name, keys), [*keys, "fold"]
        )
    filers = materialize(filers)

    logit = fit_log_odds(
        filers.filter(~is_holdout), _features(base_rate), late_rate, F.col("weight")
    )
    scored = materialize(
        filers.filter(is_holdout).select(*_FILER_KEYS, "trades", logit.alias("odds"))
    )
    probability = sigmoid(
        calibrate_log_odds(scored, F.col("odds"), F.col("trades"), base_rate)
    )
    return lookup_join(trades.filter(~is_training), scored, _FILER_KEYS).select(
        "id", is_late.alias("is_late"), probability.alias("late_probability")
    )


def _out_of_fold_totals(
    counts: DataFrame, prefix: str, keys: Sequence[str]
) -> DataFrame:
    """For each key and fold, sum the total and late trade weights over all other folds."""
    weight_columns = ("weight", "late_weight")
    key_window = Window.partitionBy(*keys)
    oof_totals = (
        (F.sum(column).over(key_window) - F.col(column)).alias(f"{prefix}_{column}")
        for column in weight_columns
    )
    return (
        counts.groupBy(*keys, "fold")
        .agg(*sum_columns(*weight_columns))
        .select(*keys, "fold", *oof_totals)
    )


def _features(base_rate: float) -> dict[str, Column]:
    def target_encode(name: str, prior: Column | float) -> Column:
        late_weight = F.col(f"{name}_late_weight") + prior * PRIOR_WEIGHT
        return late_weight / (F.col(f"{name}_weight") + PRIOR_WEIGHT)

    return {
        "ticker": log_odds(target_encode("ticker", base_rate)),
        "position": log_odds(
            target_encode("position", target_encode("ticker", base_rate))
        ),
        "role": log_odds(target_encode("role", base_rate)),
    }


def late_filing_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    max_weight: int | None = DEFAULT_MAX_WEIGHT,
) -> DataFrame:
    """Train on trades filed before ``cutoff`` and predict late-filing probabilities for the rest.

    Args:
        max_weight: Cap on the total weight of a filer's trades within a fold, applied to both
            model fitting and the ticker, position and role target encodings. All trades still
            count toward the filer's late rate. Trades in a filing share the same label, so
            without a cap (None) one very large filing can dominate the model.
    """
    return predict_late_probabilities(read_trades(spark, data_dir), cutoff, max_weight)

"""Logistic regression that returns the fitted model as a column expression."""

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.workspace import materialize

logger = logging.getLogger(__name__)

RIDGE_PENALTY = 0.05
_SHIFTS = [step / 2 for step in range(-16, 17)]


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return F.log(probability / (1 - probability))


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability; the inverse of :func:`log_odds`."""
    return 1 / (1 + F.exp(-logit))


def fit_log_odds(
    examples: DataFrame, features: Mapping[str, Column], label: Column, weight: Column
) -> Column:
    """Fit a weighted logistic regression to ``label``, a proportion between 0 and 1.

    Returns a log-odds expression that can score any row for which ``features`` can be computed.
    If either class is missing from the examples, returns the log-odds of the smoothed label mean.
    """
    features = {name: feature.cast("double") for name, feature in features.items()}
    vector = array_to_vector(F.array(*features.values()))
    training = materialize(
        examples.select(vector, label.cast("double"), weight).toDF(
            "features", "label", "weight"
        )
    )
    positive_weight, negative_weight = training.agg(
        F.sum(F.col("label") * F.col("weight")),
        F.sum((1 - F.col("label")) * F.col("weight")),
    ).first()
    if not positive_weight or not negative_weight:
        return F.log(F.lit(((positive_weight or 0) + 1) / ((negative_weight or 0) + 1)))

    # Iteratively reweighted least squares takes a few passes, versus dozens for gradient descent.
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(training)
    coefficients = dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True)
    )
    logger.info("Learned coefficients: %s", coefficients)
    return model.intercept + sum(
        features[name] * coef for name, coef in coefficients.items()
    )


def calibrate_log_odds(
    df: DataFrame, logit: Column, weight: Column, target_rate: float
) -> Column:
    """Shift log-odds so the weighted mean probability over ``df`` is close to ``target_rate``."""
    means = df.agg(
        *(F.sum(sigmoid(logit + shift) * weight) / F.sum(weight) for shift in _SHIFTS)
    ).first()
    return (
        logit
        if means[0] is None
        else logit + float(np.interp(target_rate, list(means), _SHIFTS))
    )

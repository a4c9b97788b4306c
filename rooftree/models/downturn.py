"""Logistic regression on momentum features for the probability that a region's home value is lower a year later."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from rooftree.models.features import MOMENTUM_FEATURES
from rooftree.runtime.session import create_small_dataframe

_INTERCEPT = "intercept"
# Distributed floating-point sums vary slightly between runs, so round the weights for reproducibility.
_WEIGHT_DECIMALS = 3


def fit(features_df: DataFrame) -> DataFrame:
    """Train on the output of `features.build_year_end_features` and return a small `feature`/`weight` table to persist.

    If the training data is empty or has only one class, every region gets the same smoothed downturn rate.
    """
    training_df = features_df.filter(features_df.next_closing.isNotNull()).select(
        array_to_vector(array(*MOMENTUM_FEATURES)).alias("features"),
        (features_df.next_closing < features_df.closing).cast("double").alias("label"),
    )
    positives, negatives = training_df.agg(
        count_if(training_df.label == 1), count_if(training_df.label == 0)
    ).first()
    if positives and negatives:
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_df)
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(MOMENTUM_FEATURES, model.coefficients)),
        }
    else:
        weights = {_INTERCEPT: math.log((positives + 1) / (negatives + 1))}
    rounded_weights = [
        (feature, round(float(weight), _WEIGHT_DECIMALS))
        for feature, weight in weights.items()
    ]
    return create_small_dataframe(
        features_df.sparkSession, rounded_weights, "feature string, weight double"
    )


def score(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each region's `risk` at the cutoff of `features_df`, which may be later than the training cutoff."""
    weights = dict(model.collect())
    intercept = lit(weights.pop(_INTERCEPT))
    log_odds = sum(
        (col(feature) * weights[feature] for feature in sorted(weights)), intercept
    )
    return features_df.filter(features_df.years_back == 0).select(
        "region_id", "closing", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def with_outcome(scores: DataFrame, monthly: DataFrame, month: int) -> DataFrame:
    """Add `fell`: whether the value in `month` is below the closing value, or null if it is missing."""
    actuals = monthly.filter(monthly.month == month).select("region_id", "cents")
    fell = (col("cents") < col("closing")).alias("fell")
    return scores.join(actuals, "region_id", "left").select("region_id", "risk", fell)

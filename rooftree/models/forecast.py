"""Twelve-month home value forecasts from one regression per horizon, pooled over all regions and years."""

import datetime as dt
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    least,
    lit,
)

from rooftree.functions.money import from_cents
from rooftree.functions.months import month_end, month_number_of
from rooftree.models.features import MOMENTUM_FEATURES, build_year_end_features
from rooftree.operators.medians import aggregate_with_medians
from rooftree.runtime.scratch import materialize
from rooftree.runtime.session import create_small_dataframe

HORIZONS = range(1, 13)

# `same_season` is the growth over the horizon's calendar months one year earlier.
_PREDICTORS = ("constant", *MOMENTUM_FEATURES, "same_season")
# Shrinks the weights towards zero (a no-change forecast) when training data is sparse.
_RIDGE_PENALTY = 1e-4
# Cap on absolute log growth. Weights fitted to a few noisy series could otherwise extrapolate without limit.
_MAX_GROWTH = 3.0
# Distributed floating-point sums vary slightly between runs, so round the weights for reproducibility.
_WEIGHT_DECIMALS = 6


def forecast(monthly: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train through the cutoff month and return a `forecast` per horizon for each region with a value that month.

    The value at the cutoff is included as the `no_change` baseline.
    """
    examples = _explode_horizons(materialize(build_year_end_features(monthly, cutoff)))
    weights = broadcast(_fit(examples.filter(examples.outcome.isNotNull())))
    log_growth = sum(
        col(name) * col("weights")[index] for index, name in enumerate(_PREDICTORS)
    )
    clipped_log_growth = greatest(
        lit(-_MAX_GROWTH), least(lit(_MAX_GROWTH), log_growth)
    )
    scoring_df = examples.filter(examples.years_back == 0).join(weights, "horizon")
    return scoring_df.select(
        "region_id",
        "horizon",
        month_end(col("horizon") + month_number_of(cutoff)).alias("date"),
        (col("level") / 100 * exp(clipped_log_growth)).alias("forecast"),
        from_cents("closing").alias("no_change"),
    )


def with_actuals(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Add the observed value as `actual`, or null if it is missing."""
    actuals = monthly.select(
        "region_id",
        month_end("month").alias("date"),
        from_cents("cents").alias("actual"),
    )
    return forecasts.join(actuals, ["region_id", "date"], "left").select(
        *forecasts.columns, "actual"
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median relative error per horizon for the model and the no-change baseline."""
    actual = forecasts.actual.cast("double")
    errors = forecasts.filter(actual.isNotNull()).select(
        "horizon",
        F.abs(forecasts.forecast / actual - 1).alias("model"),
        F.abs(forecasts.no_change.cast("double") / actual - 1).alias("no_change"),
    )
    median_columns = {"model_error": "model", "no_change_error": "no_change"}
    return aggregate_with_medians(
        errors, ["horizon"], median_columns, count("*").alias("region_count")
    )


def _explode_horizons(features_df: DataFrame) -> DataFrame:
    """Explode each year end into one row per horizon. `outcome` is null if any change up to the horizon is missing."""
    last_year_growth = accumulate(
        coalesce(features_df.changes[horizon - 1], "last_year") for horizon in HORIZONS
    )
    next_year_growth = accumulate(
        features_df.next_changes[horizon - 1] for horizon in HORIZONS
    )
    growth_by_horizon = arrays_zip(
        lit(list(HORIZONS)), array(*last_year_growth), array(*next_year_growth)
    )
    return features_df.select(
        "*",
        lit(1.0).alias("constant"),
        inline(growth_by_horizon).alias("horizon", "same_season", "outcome"),
    )


def _fit(training_df: DataFrame) -> DataFrame:
    """Fit one row of ridge regression `weights` per horizon, aggregating the normal equations in a single pass."""
    columns = (*_PREDICTORS, "outcome")
    upper_indices = list(combinations_with_replacement(range(len(columns)), 2))
    product_sums = array(
        *[
            F.sum(col(columns[row]) * col(columns[column]))
            for row, column in upper_indices
        ]
    )
    sums_by_horizon = dict(training_df.groupBy("horizon").agg(product_sums).collect())

    def solve_weights(horizon: int) -> list[float]:
        gram_matrix = np.zeros((len(columns), len(columns)))
        for (row, column), total in zip(
            upper_indices, sums_by_horizon.get(horizon, ())
        ):
            gram_matrix[row, column] = gram_matrix[column, row] = total
        weights = np.linalg.solve(
            gram_matrix[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(_PREDICTORS)),
            gram_matrix[:-1, -1],
        )
        return weights.round(_WEIGHT_DECIMALS).tolist()

    weight_rows = [(horizon, solve_weights(horizon)) for horizon in HORIZONS]
    return create_small_dataframe(
        training_df.sparkSession, weight_rows, "horizon int, weights array<double>"
    )

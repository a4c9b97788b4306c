"""Rent estimation from home values and the rents of nearby regions.

For each month, log yield (yield = rent / home value) is regressed on log home value nationwide. The state's
and then the metro's mean residual are added, each shrunk towards zero when based on few regions.

The model's sufficient statistics are sums. Subtracting a region's own terms gives a leave-one-out fit, so
the error on regions with rents is an out-of-sample estimate of the error on those without. The terms are
integers, which makes the subtraction exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    median,
    rint,
    when,
    year,
)

from rooftree.functions.money import from_cents
from rooftree.functions.months import month_end
from rooftree.operators.medians import aggregate_with_medians
from rooftree.operators.skew import lookup_join
from rooftree.runtime.scratch import materialize

# Logs are stored as fixed-point thousandths, and home values are normalized by a typical value to keep sums small.
_FIXED_POINT_SCALE = 1000
_TYPICAL_HOME_CENTS = 25_000_000
# Used when no other region has a rent in the month. Assumes a home is worth about fifteen years of rent.
_FALLBACK_LOG_YIELD = -math.log(15 * 12)
# Log yields at least this far from their region's median are treated as data errors and excluded from training.
_OUTLIER_THRESHOLD = 1.0
# Pseudo-count of zero-residual regions at each level, which shrinks its mean residual towards zero.
_SHRINKAGE = {"state": 0.5, "metro": 3.0}
_LEVEL_KEYS = {
    "nation": ["month"],
    "state": ["state_name", "month"],
    "metro": ["metro_id", "state_name", "month"],
}
_REGRESSION_TERMS = ("n", "x", "y", "xx", "xy")


def estimate_rents(home_and_rent: DataFrame, region_directory: DataFrame) -> DataFrame:
    """Compute a `rent_estimate` for every home value in months where at least one region has both metrics."""
    region_lookup = region_directory.select("region_id", "state_name", "metro_id")
    home_values = materialize(
        _with_regression_terms(
            home_and_rent.filter(home_and_rent.home.isNotNull())
        ).join(region_lookup, "region_id", "left")
    )
    observed_rents = home_values.filter(home_values.rent.isNotNull())
    metro_totals = materialize(
        observed_rents.groupBy(*_LEVEL_KEYS["metro"]).agg(
            *[F.sum(term).alias(term) for term in _REGRESSION_TERMS]
        )
    )
    joined = home_values
    for level, keys in _LEVEL_KEYS.items():
        totals = metro_totals.groupBy(*keys).agg(
            *[F.sum(term).alias(f"{level}_{term}") for term in _REGRESSION_TERMS]
        )
        joined = lookup_join(
            joined, totals, keys, "inner" if level == "nation" else "left"
        )
    return _with_estimated_yield(joined).select(
        "region_id",
        month_end("month").alias("date"),
        from_cents("home").alias("home_value"),
        from_cents("rent").alias("rent_value"),
        (col("home") / 100 * exp("log_yield")).alias("rent_estimate"),
    )


def compute_estimate_errors(estimates: DataFrame) -> DataFrame:
    """Compute the median relative error per year for the model and a baseline that uses each month's median yield."""
    observed_yields = estimates.filter(estimates.rent_value.isNotNull()).select(
        "date",
        (
            estimates.rent_value.cast("double") / estimates.home_value.cast("double")
        ).alias("own_yield"),
        F.abs(estimates.rent_estimate / estimates.rent_value.cast("double") - 1).alias(
            "model"
        ),
    )
    median_yields = aggregate_with_medians(
        observed_yields, ["date"], {"typical_yield": "own_yield"}
    )
    errors = lookup_join(observed_yields, materialize(median_yields), ["date"]).select(
        year("date").alias("calendar_year"),
        "model",
        F.abs(col("typical_yield") / col("own_yield") - 1).alias("baseline"),
    )
    median_columns = {"model_error": "model", "baseline_error": "baseline"}
    return aggregate_with_medians(
        errors, ["calendar_year"], median_columns, count("*").alias("row_count")
    )


def _with_regression_terms(home_values: DataFrame) -> DataFrame:
    """Add `log_size` and each row's regression terms, which are zero for rows excluded from training."""
    yields = home_values.withColumn(
        "log_yield", log(home_values.rent / home_values.home)
    )
    median_log_yield = median("log_yield").over(Window.partitionBy("region_id"))
    flagged = yields.withColumns(
        {
            "log_size": rint(
                log(home_values.home / _TYPICAL_HOME_CENTS) * _FIXED_POINT_SCALE
            ).cast("long"),
            "n": when(
                F.abs(yields.log_yield - median_log_yield) < _OUTLIER_THRESHOLD, 1
            ).otherwise(0),
        }
    )
    x = flagged.n * flagged.log_size
    y = when(
        flagged.n == 1, rint(flagged.log_yield * _FIXED_POINT_SCALE).cast("long")
    ).otherwise(0)
    return flagged.withColumns({"x": x, "y": y, "xx": x * x, "xy": x * y}).drop(
        "log_yield"
    )


def _with_estimated_yield(df: DataFrame) -> DataFrame:
    def leave_one_out_sum(level: str, term: str) -> Column:
        return coalesce(col(f"{level}_{term}") - col(term), lit(0)).cast("double")

    n, x, y, xx, xy = (leave_one_out_sum("nation", term) for term in _REGRESSION_TERMS)
    # The ridge penalty in the denominator keeps the slope near zero when training data is sparse.
    df = df.withColumn(
        "slope",
        when(
            n > 0, (xy - x * y / n) / (xx - x * x / n + _FIXED_POINT_SCALE**2)
        ).otherwise(0),
    )
    df = df.withColumn(
        "base",
        when(n > 0, (y - df.slope * x) / n).otherwise(
            _FALLBACK_LOG_YIELD * _FIXED_POINT_SCALE
        ),
    )
    for level, shrinkage in _SHRINKAGE.items():
        n, x, y = (leave_one_out_sum(level, term) for term in ("n", "x", "y"))
        df = df.withColumn(
            "base", df.base + (y - df.slope * x - n * df.base) / (n + shrinkage)
        )
    return df.withColumn(
        "log_yield", (df.base + df.slope * df.log_size) / _FIXED_POINT_SCALE
    )

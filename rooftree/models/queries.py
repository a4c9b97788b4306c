"""Entry points that fit and apply the models to the tables in a data directory.

Secondary outputs are written to `warehouse`, or to a scratch warehouse if none is given, and
can then be read by name in the session.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import last_day, lit

from rooftree.functions.months import month_number_of
from rooftree.models import downturn, forecast, profiles, rents
from rooftree.models.features import build_year_end_features
from rooftree.operators.neighbours import find_nearest_neighbours
from rooftree.operators.series import (
    pivot_monthly_home_and_rent,
    aggregate_monthly_home_values,
)
from rooftree.runtime.scratch import materialize
from rooftree.sources.tables import read_histories, read_table
from rooftree.sources.warehouse import Warehouse

BACKTEST_CUTOFF = dt.date(2023, 12, 31)
PROFILE_YEARS = range(2015, 2025)


def forecast_home_values(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = BACKTEST_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast each region's home value for the twelve months after the cutoff, and store `forecast_errors`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    training_df, holdout_df = _split_home_values_at_cutoff(spark, data_dir, cutoff)
    forecasts = materialize(
        forecast.with_actuals(forecast.forecast(training_df, cutoff), holdout_df)
    )
    warehouse.store("forecast_errors", forecast.compute_forecast_errors(forecasts))
    return forecasts.drop("no_change")


def downturn_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = BACKTEST_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each region's probability of a lower home value a year after the cutoff, and store `downturn_model`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    training_df, holdout_df = _split_home_values_at_cutoff(spark, data_dir, cutoff)
    features_df = materialize(
        build_year_end_features(training_df, cutoff).drop("changes", "next_changes")
    )
    model = warehouse.store("downturn_model", downturn.fit(features_df))
    return downturn.with_outcome(
        downturn.score(features_df, model), holdout_df, month_number_of(cutoff) + 12
    )


def estimate_missing_rents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute leave-one-out rent estimates for each region, and store `rent_estimate_errors`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    home_and_rent = pivot_monthly_home_and_rent(*read_histories(spark, data_dir))
    estimates = materialize(
        rents.estimate_rents(
            home_and_rent, read_table(spark, data_dir, "region_directory")
        )
    )
    warehouse.store("rent_estimate_errors", rents.compute_estimate_errors(estimates))
    return estimates


def similar_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's five nearest neighbours by ten-year growth profile."""
    return find_nearest_neighbours(
        _load_growth_profiles(spark, data_dir), "profile", count=5
    )


def market_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster regions into six market segments by ten-year growth profile, and store `segment_profiles`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    assignments, segments = profiles.segment_regions(
        _load_growth_profiles(spark, data_dir), PROFILE_YEARS, count=6
    )
    warehouse.store("segment_profiles", segments)
    return assignments


def common_factors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the loadings of the growth profiles' top three principal components, and store `factor_scores`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    growth_profiles = _load_growth_profiles(spark, data_dir)
    factors = profiles.fit_factors(growth_profiles, PROFILE_YEARS, count=3)
    warehouse.store("factor_scores", factors.scores(growth_profiles))
    return factors.loadings(spark)


def _split_home_values_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split monthly home values into a training set through the cutoff month and a holdout set after it."""
    history = read_table(spark, data_dir, "home_history")
    is_training = history.date <= last_day(lit(cutoff))
    return aggregate_monthly_home_values(
        history.filter(is_training)
    ), aggregate_monthly_home_values(history.filter(~is_training))


def _load_growth_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        profiles.build_growth_profiles(
            read_table(spark, data_dir, "home_history"), PROFILE_YEARS
        )
    )

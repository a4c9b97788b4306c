"""Entry points that run the market analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.analytics import (
    comovement,
    cycles,
    geography,
    growth,
    indexes,
    summaries,
    tiers,
    trends,
    valuation,
)
from rooftree.analytics.inequality import compute_theil_decomposition
from rooftree.metrics import GROWTH_MART, TIME_SERIES_MART
from rooftree.operators import series
from rooftree.operators.layers import derive_layers
from rooftree.sources.tables import read_histories, read_table
from rooftree.sources.warehouse import Warehouse


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-aligned year-over-year and month-over-month home value growth."""
    return growth.calendar_growth(_read_monthly_home_values(spark, data_dir))


def growth_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by home value growth and by rent growth within each region type and month."""
    return growth.rank_by_growth(
        _read_monthly_by_metric(spark, data_dir), _read_directory(spark, data_dir)
    )


def growth_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten fastest and ten slowest growing markets per region type and month."""
    return growth.get_top_and_bottom_regions(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def long_run_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total growth, annual growth and volatility over each series' full history."""
    return growth.long_run_growth(_read_monthly_by_metric(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate home value gaps of up to a year and flag the interpolated months."""
    return growth.fill_gaps(_read_monthly_home_values(spark, data_dir))


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly series to one row per region and year."""
    return growth.annual_summary(_read_monthly_home_and_rent(spark, data_dir))


def home_vs_rent_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare home value growth with rent growth for every region and month."""
    return valuation.home_vs_rent_growth(_read_monthly_home_and_rent(spark, data_dir))


def affordability_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the markets and periods in which home value growth consistently outpaced rent growth."""
    return valuation.find_price_pressure_periods(
        _read_monthly_home_and_rent(spark, data_dir)
    )


def valuation_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's price-to-rent ratio with its trailing five-year history."""
    return valuation.compare_ratio_to_history(
        _read_monthly_home_and_rent(spark, data_dir)
    )


def valuation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure subsequent home value and rent growth in markets with low or high price-to-rent ratios."""
    return valuation.backtest(_read_monthly_home_and_rent(spark, data_dir))


def ratio_with_latest_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute as-of price-to-rent ratios, falling back to a recent rent when the current month's is missing."""
    return valuation.ratio_with_latest_rent(
        _read_monthly_home_and_rent(spark, data_dir)
    )


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of the two metrics required for a price-to-rent ratio, by state and year."""
    return geography.metric_coverage(
        _read_monthly_home_and_rent(spark, data_dir), _read_directory(spark, data_dir)
    )


def local_vs_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ZIP area and city with its metro by home value and growth."""
    return geography.compare_to_metro(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def local_vs_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's growth with the median for its state and region type."""
    return geography.compare_to_state(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly ZIP home values to metro, state and national level."""
    return geography.roll_up_zip_areas(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def region_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each region's ancestors in the geographic hierarchy."""
    return geography.get_ancestors(_read_directory(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ZIP values for each city, county and metro, and compare with the published values."""
    return geography.roll_up_hierarchy(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def value_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly home value inequality into between-state, between-metro and within-metro components."""
    return compute_theil_decomposition(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def state_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time series and growth marts by state and month for dashboards."""
    layers = derive_layers(*read_histories(spark, data_dir))
    return summaries.state_dashboard(layers[TIME_SERIES_MART], layers[GROWTH_MART])


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of regional home values for each state and the nation."""
    return summaries.estimate_value_quantiles(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def approx_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of regions with data per state, per year and overall, from persisted sketches."""
    sketches_df = summaries.build_region_sketches(*read_histories(spark, data_dir))
    return summaries.estimate_region_counts(
        Warehouse.scratch(spark).store("region_sketches", sketches_df)
    )


def chained_state_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained home value index per state that is robust to regions entering or leaving the data."""
    return indexes.compute_chained_index(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def state_growth_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states each month by the year-over-year growth of their chained home value index."""
    return indexes.rank_states(chained_state_index(spark, data_dir))


def panel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fixed-effects home value index per state on an unbalanced panel of its ZIP areas."""
    return indexes.fit_panel_index(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def tier_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the gap between top-tier and bottom-tier home values in each region."""
    return tiers.compute_divergence(_read_monthly_tiers(spark, data_dir))


def tier_appreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-tier and bottom-tier home value appreciation in each region."""
    return tiers.compare_appreciation(_read_monthly_tiers(spark, data_dir))


def tier_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure housing inequality per state and year using the ratio between price tiers."""
    return tiers.compute_polarization(
        _read_monthly_tiers(spark, data_dir), _read_directory(spark, data_dir)
    )


def event_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each affected market's mean home value in the 12 months before and after an economic event."""
    events_df = read_table(spark, data_dir, "market_events")
    return cycles.compute_event_window_means(
        _read_monthly_home_values(spark, data_dir),
        _read_directory(spark, data_dir),
        events_df,
    )


def market_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each region's history into periods of growth, recovery, stagnation and decline."""
    return cycles.market_phases(_read_monthly_home_values(spark, data_dir))


def drawdown_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's major drawdowns, with their depth and time to recovery."""
    return cycles.find_drawdowns(_read_monthly_home_values(spark, data_dir))


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's 3-month and 12-month moving averages and flag crossovers."""
    return cycles.compute_momentum(_read_monthly_home_values(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve monthly seasonal adjustment factors for each series."""
    return trends.compute_seasonal_factors(_read_monthly_by_metric(spark, data_dir))


def seasonally_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each series with its own factors so that adjacent months are comparable."""
    return trends.seasonally_adjusted(_read_monthly_by_metric(spark, data_dir))


def trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's home values into long-term trend and cyclical components."""
    return trends.decompose_trend_cycle(_read_monthly_home_values(spark, data_dir))


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each market's growth rate."""
    return trends.detect_growth_regimes(_read_monthly_home_values(spark, data_dir))


def home_rent_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many months rents lag home values in each region."""
    return comovement.compute_lead_lag_correlations(
        _read_monthly_home_and_rent(spark, data_dir)
    )


def comovement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of markets within a metro whose home value changes are strongly correlated."""
    return comovement.find_correlated_metro_pairs(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each metro's regions into submarkets connected by strongly correlated home value changes."""
    return comovement.cluster_submarkets(
        _read_monthly_home_values(spark, data_dir), _read_directory(spark, data_dir)
    )


def _read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_directory")


def _read_monthly_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.aggregate_monthly_home_values(
        read_table(spark, data_dir, "home_history")
    )


def _read_monthly_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.aggregate_monthly_by_metric(
        series.home_and_rent_observations(*read_histories(spark, data_dir))
    )


def _read_monthly_home_and_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pivot_monthly_home_and_rent(*read_histories(spark, data_dir))


def _read_monthly_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    observations_df = series.tier_observations(
        read_table(spark, data_dir, "tier_history")
    )
    return series.pivot_monthly_metrics(observations_df, tiers.TIERS)

"""Transformations for the staging and mart layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from rooftree.functions.money import price_to_rent, relative_change
from rooftree.metrics import GROWTH_MART, HOME, RENT, TIME_SERIES_MART
from rooftree.operators.joins import HeavyKeys, balanced_left_join
from rooftree.operators.ordering import with_lag_columns
from rooftree.operators.skew import HotKeys

# Logical primary key of every layer. Uniqueness is not enforced.
ROW_KEY = ("region_id", "date")
# Lag offset for the growth mart, in rows.
GROWTH_LAG = 12
# Sort order within a region. Columns after the date are tie-breakers that make results independent of input order.
_GROWTH_ORDER = ("date", "home_value", "state", "region_name")


def filter_complete_rows(raw: DataFrame, value_column: str) -> DataFrame:
    """Keep raw rows with a non-null state, date and value, including zeros, negative values and duplicates."""
    return raw.filter(
        raw.state_name.isNotNull()
        & raw.date.isNotNull()
        & raw[value_column].isNotNull()
    )


def select_staging_columns(raw: DataFrame, value_column: str) -> DataFrame:
    return raw.select(
        "region_id",
        "region_name",
        col("state_name").alias("state"),
        "date",
        value_column,
    )


def build_staging_table(raw: DataFrame, value_column: str) -> DataFrame:
    """Build a metric's staging table from complete raw rows, selecting the columns the marts need."""
    return select_staging_columns(filter_complete_rows(raw, value_column), value_column)


def join_rents(
    homes: DataFrame, rents: DataFrame, heavy_regions: HeavyKeys | None = None
) -> DataFrame:
    """Left join staged home values to rents on region and exact date, keeping every match."""
    aligned = balanced_left_join(
        homes, rents.select(*ROW_KEY, "rent_value"), ROW_KEY, heavy_regions, block=year
    )
    return aligned.select(*homes.columns, "rent_value")


def time_series_mart(
    homes: DataFrame, rents: DataFrame, heavy_regions: HeavyKeys | None = None
) -> DataFrame:
    """Return the home value, rent and price-to-rent ratio per region and month."""
    return with_ratio(join_rents(homes, rents, heavy_regions))


def with_ratio(aligned: DataFrame) -> DataFrame:
    return aligned.withColumn(
        "price_to_rent_ratio", price_to_rent("home_value", "rent_value")
    )


def with_lagged_home_value(
    homes: DataFrame, hot_regions: HotKeys | None = None
) -> DataFrame:
    """Add `home_value_last_year`, the home value lagged by 12 rows within each region.

    The lag is row-based, so it spans more than a year after a gap. Rows with a null id form one region.
    """
    order_by = [name for name in _GROWTH_ORDER if name in homes.columns]
    if hot_regions is None:
        hot_regions = HotKeys.of(homes, "region_id")
    return with_lag_columns(
        homes,
        ["region_id"],
        order_by,
        hot_regions,
        {"home_value_last_year": ("home_value", GROWTH_LAG)},
    )


def growth_mart(homes: DataFrame, hot_regions: HotKeys | None = None) -> DataFrame:
    """Return the home value, its 12-row lag and the growth between them per region and month."""
    return with_growth(with_lagged_home_value(homes, hot_regions))


def with_growth(lagged: DataFrame) -> DataFrame:
    return lagged.withColumn(
        "home_value_yoy", relative_change("home_value", "home_value_last_year")
    )


def build_marts(
    homes: DataFrame, rents: DataFrame, heavy_regions: HeavyKeys
) -> dict[str, DataFrame]:
    """Return both marts keyed by name, reusing one set of per-region row counts for skew handling.

    The counts only affect the query plans. They are cheapest to compute on the raw tables, which are clustered by region.
    """
    home_counts = {region: count for region, (count, _) in heavy_regions.sizes.items()}
    hot_regions = HotKeys.from_sizes(
        homes.sparkSession, heavy_regions.columns, home_counts
    )
    return {
        TIME_SERIES_MART: time_series_mart(homes, rents, heavy_regions),
        GROWTH_MART: growth_mart(homes, hot_regions),
    }


def derive_layers(raw_homes: DataFrame, raw_rents: DataFrame) -> dict[str, DataFrame]:
    """Return all six layer tables as DataFrames derived from the two raw tables, without writing them."""
    homes = build_staging_table(raw_homes, HOME.value_column)
    rents = build_staging_table(raw_rents, RENT.value_column)
    return {
        HOME.raw_table: raw_homes,
        RENT.raw_table: raw_rents,
        HOME.staging_table: homes,
        RENT.staging_table: rents,
        **build_marts(homes, rents, HeavyKeys.of(raw_homes, raw_rents, "region_id")),
    }

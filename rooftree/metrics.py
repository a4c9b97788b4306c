"""The two published metrics and their column and table names."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    name: str
    value_column: str
    raw_table: str
    staging_table: str

    @property
    def panel_table(self) -> str:
        """Name of the wide table holding the release as published, with one column per month."""
        return f"{self.name}_wide"

    @property
    def quarantine_table(self) -> str:
        """Name of the table holding the cells that failed to parse in the latest load."""
        return f"{self.raw_table}_quarantine"


HOME = Metric("home", "home_value", "raw_home_values", "stg_home_values")
RENT = Metric("rent", "rent_value", "raw_rents", "stg_rents")
METRICS = (HOME, RENT)

TIME_SERIES_MART = "mart_time_series"
GROWTH_MART = "mart_growth"
LAYER_TABLES = (
    HOME.raw_table,
    RENT.raw_table,
    HOME.staging_table,
    RENT.staging_table,
    TIME_SERIES_MART,
    GROWTH_MART,
)

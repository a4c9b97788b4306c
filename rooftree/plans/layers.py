"""Build the raw, staging and mart tables and run data quality checks on them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rooftree.functions.headers import DEFAULT_HEADER_RULES, HeaderRules
from rooftree.metrics import (
    GROWTH_MART,
    HOME,
    LAYER_TABLES,
    METRICS,
    RENT,
    TIME_SERIES_MART,
    Metric,
)
from rooftree.operators.joins import HeavyKeys
from rooftree.operators.layers import (
    build_marts,
    growth_mart,
    build_staging_table,
    time_series_mart,
)
from rooftree.operators.reshape import (
    unpivot_with_raw_ids,
    parse_valid_cells,
    find_invalid_cells,
)
from rooftree.quality.checks import Check, run_checks
from rooftree.quality.suites import LAYER_SUITE
from rooftree.runtime.session import run_concurrently
from rooftree.sources.layout import read_in_chunks, replace_clustered, replace_raw
from rooftree.sources.warehouse import Warehouse

REPORT_TABLE = "dq_report"


def load_raw(
    warehouse: Warehouse,
    panel: DataFrame,
    metric: Metric,
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> int:
    """Overwrite a metric's raw and quarantine tables from a wide panel. Return the raw table's row count."""
    cells = unpivot_with_raw_ids(panel, rules)
    with warehouse.draft() as draft:
        rows_loaded, _ = run_concurrently(
            warehouse.spark,
            lambda: replace_raw(
                draft, metric.raw_table, parse_valid_cells(cells, metric.value_column)
            ),
            lambda: draft.replace(
                metric.quarantine_table, find_invalid_cells(panel, rules)
            ),
        )
    return rows_loaded


def load_raw_layer(
    warehouse: Warehouse,
    home_panel: DataFrame,
    rent_panel: DataFrame,
    home_rules: HeaderRules = DEFAULT_HEADER_RULES,
    rent_rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> dict[str, int]:
    """Atomically overwrite both raw tables without rebuilding downstream layers. Return the row count per table."""
    with warehouse.draft() as draft:
        home_count, rent_count = run_concurrently(
            warehouse.spark,
            lambda: load_raw(draft, home_panel, HOME, home_rules),
            lambda: load_raw(draft, rent_panel, RENT, rent_rules),
        )
    return {HOME.raw_table: home_count, RENT.raw_table: rent_count}


def build_staging(warehouse: Warehouse, raw_rows: DataFrame, metric: Metric) -> int:
    """Overwrite a metric's staging table from its raw rows. Return the number of rows written."""
    return replace_clustered(
        warehouse,
        metric.staging_table,
        build_staging_table(raw_rows, metric.value_column),
    )


def build_staging_layer(warehouse: Warehouse, home: DataFrame, rent: DataFrame) -> None:
    """Atomically overwrite both staging tables from the raw home value and rent rows."""
    with warehouse.draft() as draft:
        run_concurrently(
            draft.spark,
            lambda: build_staging(draft, home, HOME),
            lambda: build_staging(draft, rent, RENT),
        )


def build_time_series_mart(warehouse: Warehouse) -> int:
    """Overwrite the price-to-rent mart from both staging tables. Return the number of rows written."""
    staged_homes = _read_staging_table(warehouse, HOME)
    staged_rents = _read_staging_table(warehouse, RENT)
    return replace_clustered(
        warehouse, TIME_SERIES_MART, time_series_mart(staged_homes, staged_rents)
    )


def build_growth_mart(warehouse: Warehouse) -> int:
    """Overwrite the growth mart from the home value staging table. Return the number of rows written."""
    staged_homes = _read_staging_table(warehouse, HOME)
    return replace_clustered(warehouse, GROWTH_MART, growth_mart(staged_homes))


def plan_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build both mart DataFrames from the stored staging tables, detecting skewed regions once for both."""
    heavy_regions = HeavyKeys.of(
        warehouse.read(HOME.raw_table), warehouse.read(RENT.raw_table), "region_id"
    )
    return build_marts(
        _read_staging_table(warehouse, HOME),
        _read_staging_table(warehouse, RENT),
        heavy_regions,
    )


def _read_staging_table(warehouse: Warehouse, metric: Metric) -> DataFrame:
    return read_in_chunks(warehouse, metric.staging_table, "region_id")


def rebuild_from_raw(warehouse: Warehouse) -> None:
    """Atomically rebuild both staging tables and both marts from the stored raw tables."""
    with warehouse.draft() as draft:
        build_staging_layer(
            draft, *[read_in_chunks(draft, metric.raw_table) for metric in METRICS]
        )
        run_concurrently(
            draft.spark,
            *[
                partial(replace_clustered, draft, *mart)
                for mart in plan_marts(draft).items()
            ]
        )


def build_report(warehouse: Warehouse, checks: Sequence[Check] = LAYER_SUITE) -> int:
    """Run data quality checks on the six stored tables and write the report to the same warehouse."""
    report = run_checks({name: warehouse.read(name) for name in LAYER_TABLES}, checks)
    return warehouse.replace(REPORT_TABLE, report)

"""Compute the standard quality report for all six layers from raw table counts, without building downstream layers.

The suite only checks for null states and values, negative values, and dates. Rows are therefore counted by these
categories, and the price-to-rent mart's counts are derived by multiplying the home and rent counts per key. A key
that would fan out to billions of rows in a join costs a single multiplication.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline_outer

from rooftree.metrics import (
    GROWTH_MART,
    HOME,
    LAYER_TABLES,
    METRICS,
    RENT,
    TIME_SERIES_MART,
    Metric,
)
from rooftree.operators.layers import ROW_KEY
from rooftree.operators.skew import (
    HotKeys,
    repartition_by_keys,
    estimate_partition_count,
)
from rooftree.operators.unions import union_histories, union_all
from rooftree.quality.checks import COPIES, Check
from rooftree.quality.suites import LAYER_SUITE
from rooftree.runtime.session import create_small_dataframe

# Each placeholder SQL literal represents all states or values that match its condition.
_ANY_STATE = "'any'"
_STATE_CONDITIONS = {"NULL": "state_name IS NULL", _ANY_STATE: "state_name IS NOT NULL"}
_VALUE_CONDITIONS = {"NULL": "amount IS NULL", "-1": "amount < 0", "0": "amount >= 0"}
_STAGED_VALUES = ("-1", "0")


def build_layer_report(
    home: DataFrame, rent: DataFrame, checks: Sequence[Check] = LAYER_SUITE
) -> DataFrame:
    """Return the report `run_checks` would produce for the two raw tables' layers. Supports standard checks only."""
    if not set(checks) <= set(LAYER_SUITE):
        raise ValueError(
            "Tallies answer only the standard checks; run others on the tables themselves"
        )
    layer_placeholders = create_small_dataframe(
        home.sparkSession, [(name,) for name in LAYER_TABLES], "layer string"
    )
    layer_counts = _summarize_layer_counts(home, rent).unionByName(
        layer_placeholders, allowMissingColumns=True
    )
    check_results = layer_counts.groupBy("layer").agg(
        array(*[check.as_row() for check in checks]).alias("rows")
    )
    return (
        check_results.select("layer", inline_outer("rows"))
        .filter("layer = table_name")
        .drop("layer")
    )


def _summarize_layer_counts(home: DataFrame, rent: DataFrame) -> DataFrame:
    """Return representative rows per `layer` and date, each weighted by the number of rows it represents."""
    count_columns = {
        category: f"n{index}"
        for index, category in enumerate(
            product(METRICS, _STATE_CONDITIONS, _VALUE_CONDITIONS)
        )
    }
    conditions = {
        name: f"metric = '{metric.name}' AND {_STATE_CONDITIONS[state]} AND {_VALUE_CONDITIONS[value]}"
        for (metric, state, value), name in count_columns.items()
    }

    def count_staged(metric: Metric, value: str) -> str:
        return f"if(date IS NULL, 0, {count_columns[metric, _ANY_STATE, value]})"

    # Map each representative (layer, state, home value, rent) to a SQL expression for its row count per key.
    count_exprs = {
        (metric.raw_table, state, value, value): name
        for (metric, state, value), name in count_columns.items()
    }
    match_counts = {
        value: f"if(region_id IS NULL, 0, {count_staged(RENT, value)})"
        for value in _STAGED_VALUES
    }
    match_counts["NULL"] = f"if({' + '.join(match_counts.values())} = 0, 1, 0)"
    for value in _STAGED_VALUES:
        for layer, metric in (
            (HOME.staging_table, HOME),
            (RENT.staging_table, RENT),
            (GROWTH_MART, HOME),
        ):
            count_exprs[layer, _ANY_STATE, value, value] = count_staged(metric, value)
        for rent_value, match_count in match_counts.items():
            count_exprs[TIME_SERIES_MART, _ANY_STATE, value, rent_value] = (
                f"{count_staged(HOME, value)} * {match_count}"
            )

    structs_sql = ", ".join(
        f"struct('{layer}' AS layer, string({state}) AS state_name, string({state}) AS state, "
        f"int({home_value}) AS home_value, int({rent_value}) AS rent_value, sum({count_expr}) AS {COPIES})"
        for (layer, state, home_value, rent_value), count_expr in count_exprs.items()
    )
    counts_by_key = _count_by_key(union_histories(home, rent), conditions)
    counts_by_date = counts_by_key.groupBy("date").agg(
        expr(f"array({structs_sql}) AS rows")
    )
    return counts_by_date.select("date", inline_outer("rows")).filter(col(COPIES) > 0)


def _count_by_key(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each of the mutually exclusive conditions, per region and date.

    Keys are mostly unique, so map-side aggregation would hold a whole input split in memory without reducing the
    shuffle. It is used only for hot regions.
    """
    cases = " ".join(
        f"WHEN {condition} THEN {category}"
        for category, condition in enumerate(conditions.values())
    )
    categorized = df.select(*ROW_KEY, expr(f"CASE {cases} END AS kind"))
    counts = [
        expr(f"count_if(kind = {category}) AS {name}")
        for category, name in enumerate(conditions)
    ]
    hot_keys = HotKeys.of(df, "region_id")
    non_skewed, *skewed = hot_keys.split(categorized) if hot_keys else [categorized]
    parts = [
        repartition_by_keys(
            non_skewed, estimate_partition_count(df, weight=4), "region_id"
        ),
        *skewed,
    ]
    return union_all(part.groupBy(*ROW_KEY).agg(*counts) for part in parts)

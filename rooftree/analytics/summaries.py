"""State-level dashboard summaries: exact aggregates from the marts and approximate ones from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from rooftree.analytics.geography import explode_geo_levels, get_region_states
from rooftree.functions.money import from_cents
from rooftree.functions.months import month_end
from rooftree.metrics import HOME, RENT, Metric
from rooftree.operators.layers import build_staging_table
from rooftree.operators.medians import aggregate_with_medians
from rooftree.operators.unions import union_with_labels
from rooftree.runtime.scratch import materialize

_DASHBOARD_MEDIANS = {
    "median_home_value": "home_value",
    "median_rent": "rent_value",
    "median_ratio": "price_to_rent_ratio",
    "median_yoy": "home_value_yoy",
}
# The rank error is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1000
# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def state_dashboard(time_series: DataFrame, growth: DataFrame) -> DataFrame:
    """Compute region counts, exact medians and the share of declining markets per state and date.

    The two marts are unioned rather than joined, so duplicate keys don't cause fan-out.
    """
    keys = ["state", "date"]
    unioned = time_series.unionByName(
        growth.select(*keys, "home_value_yoy"), allowMissingColumns=True
    )
    measures = materialize(
        unioned.select(
            *keys,
            "region_id",
            *[col(name).cast("double") for name in _DASHBOARD_MEDIANS.values()]
        )
    )
    falling_share = avg((measures.home_value_yoy < 0).cast("double")).alias(
        "falling_share"
    )
    region_counts = measures.groupBy(*keys).agg(
        count_distinct("region_id").alias("region_count")
    )
    return region_counts.join(
        aggregate_with_medians(measures, keys, _DASHBOARD_MEDIANS, falling_share), keys
    )


def estimate_value_quantiles(
    monthly: DataFrame,
    region_directory: DataFrame,
    percentiles: Sequence[int] = (5, 35, 50, 65, 95),
) -> DataFrame:
    """Compute approximate monthly percentiles of regional values at the state and national levels."""
    with_state = monthly.join(get_region_states(region_directory), "region_id", "left")
    quantiles = percentile_approx(
        "cents", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    area_quantiles = (
        explode_geo_levels(with_state, state=with_state.state)
        .groupBy("month", "area", "geo_level")
        .agg(count("*").alias("region_count"), quantiles.alias("quantiles"))
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return area_quantiles.select(
        "*", by_percentile.alias("percentile", "cents")
    ).select(
        "geo_level",
        "area",
        month_end("month").alias("date"),
        "percentile",
        "region_count",
        from_cents("cents").alias("home_value"),
    )


def build_region_sketches(home: DataFrame, rent: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of region IDs per metric, state and year."""

    def select_region_ids(raw: DataFrame, metric: Metric) -> DataFrame:
        staged = build_staging_table(
            raw.filter(raw.region_id.isNotNull()), metric.value_column
        )
        return staged.select("state", year("date").alias("calendar_year"), "region_id")

    df = union_with_labels(
        "metric",
        {
            HOME.name: select_region_ids(home, HOME),
            RENT.name: select_region_ids(rent, RENT),
        },
    )
    return df.groupBy("state", "calendar_year", "metric").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("region_id", _SKETCH_BITS).alias("sketch"),
    )


def estimate_region_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct regions per metric, state and year. Subtotal rows have a null state or year.

    Distinct counts aren't additive, but their sketches can be merged without rescanning the source rows.
    """
    groups = [
        ["metric", "state", "calendar_year"],
        ["metric", "state"],
        ["metric", "calendar_year"],
        ["metric"],
    ]
    return sketches.groupingSets(groups, *groups[0]).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("region_estimate"),
    )

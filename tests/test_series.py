"""Tests for monthly series and growth, using hand-calculated examples."""

import datetime as dt

import pytest

from rooftree.analytics.growth import calendar_growth
from rooftree.operators.layers import growth_mart, build_staging_table
from rooftree.operators.series import aggregate_monthly_home_values, select_observations
from rooftree.plans.queries import stack_metrics
from rooftree.runtime.session import create_small_dataframe
from tests.support import collect_multiset, month_end

SCHEMA = (
    "region_id bigint, region_name string, state_name string, date date, home_value int"
)
JANUARY = month_end(2021, 1)
FEBRUARY = month_end(2021, 2)


@pytest.fixture
def history(spark):
    """Return 14 months from January 2020. Region 2 has one null; region 3 starts with a zero and a negative value."""
    baseline = {month: 100 + 10 * month for month in range(14)}
    values_by_region = {
        1: baseline,
        2: baseline | {5: None},
        3: baseline | {0: 0, 1: -10},
    }
    rows = [
        (region, "Alpha", "AA", month_end(2020, month + 1), value)
        for region, values in values_by_region.items()
        for month, value in values.items()
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def collect_rows_with_prior_year(growth):
    with_prior_year = growth.filter(growth.home_value_last_year.isNotNull())
    return set(
        collect_multiset(
            with_prior_year.select(
                "region_id", "date", "home_value_last_year", "home_value_yoy"
            )
        )
    )


def test_growth_mart_lags_by_rows_and_returns_null_yoy_for_non_positive_base(history):
    assert collect_rows_with_prior_year(
        growth_mart(build_staging_table(history, "home_value"))
    ) == {
        (1, JANUARY, 100, 1.2),
        (1, FEBRUARY, 110, 120 / 110),
        (2, FEBRUARY, 100, 1.3),
        (3, JANUARY, 0, None),
        (3, FEBRUARY, -10, None),
    }


def test_calendar_growth_matches_months_across_gaps_and_leap_years(history):
    assert collect_rows_with_prior_year(
        calendar_growth(aggregate_monthly_home_values(history))
    ) == {
        (region, *month)
        for region in (1, 2)
        for month in [(JANUARY, 100, 1.2), (FEBRUARY, 110, 120 / 110)]
    }


def test_stack_metrics_adds_extra_dataset_as_metric(spark, data_dirs):
    rows = [
        (1, "AA", dt.date(2021, 1, day), count)
        for day, count in [(1, 40), (31, 30), (31, 30), (9, 0)]
    ]
    listings = create_small_dataframe(
        spark,
        rows,
        "region_id bigint, state_name string, date date, homes_for_sale int",
    )
    stacked = stack_metrics(
        spark,
        data_dirs["empty"],
        [select_observations(listings, "homes_for_sale", "inventory")],
    )
    assert collect_multiset(stacked) == {("inventory", 1, JANUARY, 40, 3): 1}

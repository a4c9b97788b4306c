"""Small synthetic boundary cases for each analysis and audit, with hand-calculated expected results.

Months are numbered from 1, which is January 2020. Expected rows follow the query's column order.
"""

import datetime as dt
from dataclasses import dataclass
from math import log, sqrt

from tests.support import month_end


@dataclass(frozen=True)
class Example:
    tables: dict[str, list[dict]]
    expected: list[tuple]


def month_date(month_number):
    return month_end(2020, month_number)


def example(*expected, home=(), rent=(), directory=(), **extra_tables):
    return Example(
        {
            "home_history": home,
            "rent_history": rent,
            "region_directory": directory,
            **extra_tables,
        },
        list(expected),
    )


def make_series(region, values, **columns):
    """Build a region's rows from a {month: value} dict or a list of values starting at month 1."""
    monthly_values = (
        values.items() if isinstance(values, dict) else enumerate(values, 1)
    )
    return [
        {
            "region_id": region,
            "state_name": "AA",
            "date": month_date(month),
            "home_value": value,
            "rent_value": value,
            **columns,
        }
        for month, value in monthly_values
    ]


def make_panel(*region_series):
    """Build rows from one series per region, assigning sequential region IDs starting at 1."""
    return [
        row
        for region, values in enumerate(region_series, 1)
        for row in make_series(region, values)
    ]


def make_directory_rows(*regions, **columns):
    return [
        {"region_id": region, "region_type": "zip", "state_name": "AA", **columns}
        for region in regions
    ]


def make_tiers(region, top_values, bottom_values):
    return make_series(region, top_values, tier=" Top") + make_series(
        region, bottom_values, tier="BOTTOM "
    )


def utc_timestamp(month, seconds=0):
    return dt.datetime(2025, month, 1, tzinfo=dt.UTC) + dt.timedelta(seconds=seconds)


def update(update_id, amount, published, received=None, month=1, region=1):
    key = {
        "update_id": update_id,
        "metric": "home",
        "region_id": region,
        "date": month_date(month),
    }
    return {
        **key,
        "amount": amount,
        "published_at": published,
        "received_at": received or published,
    }


GROWTH_EXAMPLES = {
    # February must match the prior leap-year February. Month 3 is missing, so a 12-row lag would return month 1.
    "calendar_growth": example(
        *[
            (1, month_date(n), 100, None, None, None if n in (1, 4) else 0, None)
            for n in [1, 2, *range(4, 13)]
        ],
        (1, month_date(13), 100, 100, 0, 0, None),
        (1, month_date(14), 110, 100, 0.1, 0.1, 13),
        (1, month_date(15), 99, None, None, -0.1, 13),
        home=make_panel(dict.fromkeys([1, 2, *range(4, 14)], 100) | {14: 110, 15: 99}),
    ),
    "growth_rank": example(
        ("home", 1, month_date(13), "zip", 0.1, 1, 3, None),
        ("home", 2, month_date(13), "zip", 0.1, 1, 3, None),
        ("home", 3, month_date(13), "zip", 0, 3, 3, None),
        ("home", 3, month_date(25), "zip", -0.5, 1, 1, 3),
        home=make_panel(
            {1: 100, 13: 110}, {1: 30, 13: 33}, {1: 10, 13: 10, 25: 5}, {1: 1, 13: 9}
        ),
        directory=make_directory_rows(1, 2, 3),
    ),
    # Of the eleven regions, the last two tie for first place and therefore also for tenth from the bottom.
    "growth_top_bottom": example(
        *[("zip", month_date(13), "bottom", n, n, None, n / 100) for n in range(1, 11)],
        ("zip", month_date(13), "top", 1, 10, None, 0.1),
        ("zip", month_date(13), "top", 2, 11, None, 0.1),
        *[
            ("zip", month_date(13), "top", 12 - n, n, None, n / 100)
            for n in range(2, 10)
        ],
        home=make_panel(*[{1: 100, 13: 100 + min(n, 10)} for n in range(1, 12)]),
        directory=make_directory_rows(*range(1, 12)),
    ),
    "long_run_growth": example(
        ("home", 1, month_date(1), month_date(25), 3, 1, log(2) * sqrt(24)),
        ("home", 2, month_date(1), month_date(12), 1, None, None),
        ("rent", 1, month_date(1), month_date(13), 0.5, 0.5, None),
        home=make_panel({1: 100, 2: 200, 3: 100, 25: 400}, {1: 1, 2: 5, 12: 2}),
        rent=make_panel({1: 2, 13: 3}),
    ),
    # A 12-month gap is interpolated; a 13-month gap is not.
    "fill_gaps": example(
        (1, month_date(1), 100, False),
        *[(1, month_date(n), 90 + 10 * n, True) for n in range(2, 14)],
        (1, month_date(14), 230, False),
        (1, month_date(28), 5, False),
        home=make_panel({1: 100, 5: 0, 14: 230, 28: 5}),
    ),
    "annual_summary": example(
        (1, 2020, 2, 2, 180, 1.5, 120, 20),
        (1, 2021, 0, 1, None, 7, None, None),
        home=make_panel({1: 240, 11: 120}),
        rent=make_panel({1: 1, 12: 2, 13: 7}),
    ),
}

VALUATION_EXAMPLES = {
    "home_vs_rent_growth": example(
        (1, month_date(13), 0.1, 0.1, 0, False),
        (1, month_date(14), -0.1, -0.5, 0.4, True),
        home=make_panel({1: 100, 2: 100, 3: 100, 13: 110, 14: 90, 15: 100}),
        rent=make_panel({1: 30, 2: 30, 13: 33, 14: 15, 15: 30}),
    ),
    # A six-month streak qualifies; a five-month streak does not. Flat home values never qualify, even if rents fall.
    "affordability_pressure": example(
        (1, month_date(13), month_date(18), 6, 0.2, 0.7, 17),
        home=make_panel(
            [120] * 12 + [132] * 5 + [204], [120] * 12 + [132] * 5 + [120], [120] * 18
        ),
        rent=make_panel([1] * 18, [1] * 18, [2] * 12 + [1] * 6),
    ),
    # Month 61's window covers all 24 early ratios (10 and 20). Month 62's drops a 10 and adds month 61's ratio.
    "valuation_vs_history": example(
        *[
            (1, month_date(n), 10 if n <= 12 else 20, n - 1, None, None, None)
            for n in range(1, 25)
        ],
        (1, month_date(61), 10, 24, 15, 2 / 3, -sqrt(23 / 24)),
        (1, month_date(62), 30, 24, 15, 2, 3 * sqrt(23 / 24)),
        *[(2, month_date(n), 10, n - 1, None, None, None) for n in range(1, 25)],
        (2, month_date(25), 20, 24, 10, 2, None),
        home=make_panel(
            [120] * 12 + [240] * 12 + [None] * 36 + [120, 360], [120] * 24 + [240]
        ),
        rent=make_panel([1] * 62, [1] * 25),
    ),
    "ratio_with_latest_rent": example(
        (1, month_date(1), 240, None, None, None),
        (1, month_date(5), 240, month_date(2), 2, 10),
        (1, month_date(6), 240, None, None, None),
        home=make_panel({1: 240, 5: 240, 6: 240}),
        rent=make_panel({2: 2, 7: 9}),
    ),
    # Ratios are 10, 10, 20, 30 and 40. Regions 3 and 4 lack follow-up data but still put region 5 in the top quintile.
    "valuation_backtest": example(
        (month_date(1), 1, 12, 2, 10, 1, 2, 0.5),
        (month_date(1), 5, 60, 1, 40, 1, 3, 0),
        home=make_panel(
            {1: 120, 13: 60},
            {1: 360, 13: 720},
            {1: 240, 13: 240},
            {1: 360},
            {1: 480, 61: 480},
        ),
        rent=make_panel({1: 1, 13: 4}, {1: 3, 13: 3}, {1: 1}, {1: 1}, {1: 1, 61: 3}),
    ),
    # A two-month lead yields exactly 24 pairs; leads of one or three months yield only 23.
    "home_rent_lead_lag": example(
        (1, 2, 24, 1, True),
        home=make_panel([100 + n * n for n in range(25)]),
        rent=make_panel([None, None, *(100 + n * n for n in range(25))]),
    ),
}

GEOGRAPHY_EXAMPLES = {
    "metric_coverage": example(
        ("BB", 2020, 2, 1, 3, 1, 0.25),
        ("BB", 2021, 1, 0, 0, 1, None),
        home=make_panel([5, 5, 5], [5], [5]),
        rent=make_panel({1: 1, 2: 0, 12: 1, 13: 1}),
        directory=make_directory_rows(1, 2, state_name="BB"),
    ),
    "local_vs_metro": example(
        (2, month_date(1), 1, 50, 100, 0.5, None, None, None),
        (2, month_date(13), 1, 75, 125, 0.6, 0.5, 0.25, 0.25),
        (3, month_date(13), 1, 250, 125, 2, None, 0.25, None),
        home=make_panel({1: 100, 13: 125}, {1: 50, 2: 50, 13: 75}, {13: 250}, {13: 1}),
        directory=make_directory_rows(2, metro_id=1)
        + make_directory_rows(3, metro_id=1, region_type="city")
        + make_directory_rows(4, metro_id=1, region_type="county"),
    ),
    "local_vs_state": example(
        (1, month_date(13), "AA", "zip", 0.1, 0.25, -0.15, 2),
        (2, month_date(13), "AA", "zip", 0.4, 0.25, 0.15, 2),
        (3, month_date(13), "aa", "zip", 1, 1, 0, 1),
        home=make_panel({1: 10, 13: 11}, {1: 10, 13: 14}, {1: 10, 13: 20}),
        directory=make_directory_rows(1, 2) + make_directory_rows(3, state_name="aa"),
    ),
    "geo_rollup": example(
        ("metro", "9", month_date(1), 2, 15, 15, 10, 20),
        ("state", "AA", month_date(1), 2, 15, 15, 10, 20),
        ("nation", "all", month_date(1), 3, 40, 20, 10, 90),
        home=make_panel([10], [20], [90], [1000]),
        directory=make_directory_rows(1, 2, metro_id=9)
        + make_directory_rows(3, state_name=None)
        + make_directory_rows(4, region_type="ZIP"),
    ),
    "region_ancestors": example(
        (2, 1, 1, "metro", True),
        (3, 2, 1, "zip", False),
        (3, 1, 2, "metro", True),
        (4, 5, 1, "zip", False),
        (5, 4, 1, "zip", False),
        (7, 6, 1, "zip", False),
        directory=make_directory_rows(1, region_type="metro")
        + [
            make_directory_rows(region, parent_id=parent)[0]
            for region, parent in {2: 1, 3: 2, 4: 5, 5: 4, 6: 404, 7: 6, 8: 8}.items()
        ],
    ),
    "hierarchy_rollup": example(
        (1, month_date(1), 2, 20, 30, 1.5),
        (2, month_date(1), 1, 10, None, None),
        home=make_panel([30], [], [10], [30]),
        directory=make_directory_rows(1, region_type="metro")
        + make_directory_rows(2, region_type="city", parent_id=1)
        + make_directory_rows(3, parent_id=2)
        + make_directory_rows(4, parent_id=1),
    ),
    # Region 1's two rent records cause join fan-out in the first mart only.
    "state_dashboard": example(
        *[("AA", month_date(n), 2, 240, None, None, None, None) for n in range(1, 13)],
        ("AA", month_date(13), 2, 120, 1.5, 7.5, -0.25, 0.5),
        home=make_panel([240] * 12 + [120], [240] * 13),
        rent=make_series(1, {13: 1}) + make_series(1, {13: 2}),
    ),
    # Adding high-priced region 3 to the sample does not affect the index.
    "chained_state_index": example(
        ("AA", month_date(1), 0, 1, 100),
        ("AA", month_date(2), 2, 2, 200),
        ("AA", month_date(4), 0, 1, 200),
        home=make_panel([10, 40], [10, 10], {2: 900, 4: 1}),
        directory=make_directory_rows(1, 2, 3),
    ),
    "state_growth_rank": example(
        ("A", month_date(13), 0.1, 1, 3),
        ("B", month_date(13), 0.1, 1, 3),
        ("C", month_date(13), 0, 3, 3),
        home=make_panel([10] * 12 + [11], [30] + [33] * 12, [5] * 13),
        directory=[
            make_directory_rows(region, state_name=state)[0]
            for region, state in enumerate("ABC", 1)
        ],
    ),
    # Values 1 and 3 share a metro, 5 is in the same state, and 7 is in another. Means: metro 2, state 3, overall 4.
    "value_inequality": example(
        (
            month_date(1),
            4,
            (log(1 / 4) + 3 * log(3 / 4) + 5 * log(5 / 4) + 7 * log(7 / 4)) / 16,
            (9 * log(3 / 4) + 7 * log(7 / 4)) / 16,
            (4 * log(2 / 3) + 5 * log(5 / 3)) / 16,
            (log(1 / 2) + 3 * log(3 / 2)) / 16,
        ),
        home=make_panel([1], [3], [5], [7]),
        directory=make_directory_rows(1, 2, metro_id=9)
        + make_directory_rows(3)
        + make_directory_rows(4, state_name="BB", metro_id=9),
    ),
}

TIER_EXAMPLES = {
    "tier_divergence": example(
        (1, month_date(13), 150, 200, -50, 0.75, 0.5, None),
        tier_history=make_tiers(1, {1: 100, 13: 150}, {1: 0, 13: 200})
        + make_series(1, {13: 999}, tier="unrated"),
    ),
    # Region 3 is excluded because its 11-month span is too short.
    "tier_appreciation": example(
        (1, month_date(1), month_date(13), 0.1, 0.1, "equal"),
        (2, month_date(2), month_date(26), 0.1, 1, "bottom"),
        tier_history=make_tiers(1, {1: 300, 13: 330}, {1: 10, 13: 11})
        + make_tiers(2, {1: 1, 2: 100, 26: 121}, {2: 10, 26: 40})
        + make_tiers(3, {1: 5, 12: 6}, {1: 1, 12: 1}),
    ),
    # Region 1's ratio rises from 2 to 3, region 2's stays at 4, and region 3 first appears with a ratio of 8.
    "tier_polarization": example(
        ("AA", 2020, 2, 3, 4, None),
        ("AA", 2021, 3, 4, 8, 0.5),
        tier_history=make_tiers(1, {11: 99, 12: 2, 24: 3}, {11: 1, 12: 1, 24: 1})
        + make_tiers(2, {12: 4, 24: 12}, {12: 1, 24: 3})
        + make_tiers(3, {24: 8}, {24: 1}),
        directory=make_directory_rows(1, 2, 3),
    ),
}

# Every rolling 12-month window sums to 1,200, so the trend is 100.
SEASONAL_VALUES = ([210] + [90] * 11) * 2

CYCLE_EXAMPLES = {
    "event_before_after": example(
        (1, 1, 2, 1, 15, 30, 2),
        home=make_panel(
            {1: 999, 2: 10, 13: 20, 14: 999, 26: 30, 27: 999}, {13: 5, 14: 5}
        ),
        market_events=[
            {"event_id": 1, "start_date": dt.date(2021, 2, 10)},
            {"event_id": 2, "start_date": dt.date(2021, 2, 10), "state_name": "BB"},
        ],
        directory=make_directory_rows(1, 2),
    ),
    # A change of exactly +/-2% is classified as stagnation; exactly matching the previous peak is growth.
    "market_phases": example(
        (1, month_date(13), month_date(14), "stagnation", 2, 0, False),
        (1, month_date(15), month_date(15), "decline", 1, -0.0201, False),
        (1, month_date(16), month_date(16), "growth", 1, 0.1, False),
        (1, month_date(17), month_date(17), "recovery", 1, 0.0201, False),
        (1, month_date(18), month_date(18), "growth", 1, 0.1, False),
        (2, month_date(13), month_date(24), "stagnation", 12, 0, True),
        (3, month_date(13), month_date(23), "stagnation", 11, 0, False),
        (3, month_date(25), month_date(25), "stagnation", 1, 0, False),
        home=make_panel(
            [100] * 12 + [102, 98, 97.99, 110, 102.01, 110],
            [7] * 24,
            [7] * 23 + [None, 7],
        ),
    ),
    # A drawdown of exactly 5% meets the threshold; one that is a cent smaller does not.
    "drawdown_recovery": example(
        (1, month_date(2), 100, month_date(3), 95, 0.05, month_date(6), 4),
        (1, month_date(8), 200, month_date(9), 50, 0.75, None, None),
        home=make_panel([100, 100, 95, None, 95, 100, 95.01, 200, 50, 199.99]),
    ),
    "momentum": example(
        (1, month_date(12), 100, 100, 1, "flat", False),
        (1, month_date(13), 104, 101, 104 / 101, "up", True),
        (1, month_date(14), 104, 101, 104 / 101, "up", False),
        (1, month_date(15), 96, 99, 96 / 99, "down", True),
        home=make_panel([100] * 12 + [112, 100, 76, None, 100]),
    ),
    # Region 2 has only 23 months of data, so it has no ratio for June.
    "seasonal_index": example(
        ("home", 1, 1, 1, 2.1),
        *[("home", 1, n, 1, 0.9) for n in range(2, 13)],
        home=make_panel(SEASONAL_VALUES, SEASONAL_VALUES[:23]),
    ),
    "seasonally_adjusted": example(
        *[
            ("home", 1, month_date(n), value, value / 100, 100)
            for n, value in enumerate(SEASONAL_VALUES, 1)
        ],
        ("rent", 1, month_date(1), 5, None, None),
        home=make_panel(SEASONAL_VALUES),
        rent=make_panel([5]),
    ),
}

AUDIT_EXAMPLES = {
    "check_column_constraints": example(
        ("home_history", "region_id", "not_null", 2, "fail"),
        ("home_history", "date", "not_null", 0, "pass"),
        ("home_history", "region_name", "max_length", 0, "pass"),
        ("home_history", "region_type", "max_length", 1, "fail"),
        ("home_history", "state_name", "max_length", 2, "fail"),
        *[
            ("rent_history", column, "not_null", 0, "pass")
            for column in ("region_id", "date")
        ],
        *[
            ("rent_history", column, "max_length", 0, "pass")
            for column in ("region_name", "region_type", "state_name")
        ],
        home=make_series(None, [1, 1], state_name="AA ")
        + make_series(1, [1], region_name="🏠" * 255, region_type="t" * 51),
    ),
    "check_primary_key": example(
        ("home_history", 1, month_date(1), 3, 2, 5, 7),
        ("rent_history", 1, month_date(1), 2, 0, None, None),
        home=make_series(1, [5]) * 2
        + make_series(1, [7])
        + make_series(1, [9], date=dt.date(2020, 1, 1))
        + make_series(None, [1]) * 2,
        rent=make_series(1, [None]) * 2,
    ),
    "dq_landed_files": example(
        (1, 2, 0, 3, 0, 1, 0, 0, "pass"),
        (2, 2, 1, 2, 0, 1, 0, 1, "warn"),
        (3, 1, 0, 2, 0, 1, 1, 0, "fail"),
        (4, 1, 0, 2, 1, 0, 0, 0, "fail"),
        (5, 0, 0, 0, 0, 0, 0, 0, "fail"),
        landed_files=[
            {"file_id": 1, "csv_text": "RegionID,StateName,2020-01\n1,AA,0\n2,,NA\n"},
            {"file_id": 2, "csv_text": "RegionID,2020-01\n1,5\n2,5,5"},
            {"file_id": 3, "csv_text": "StateName,2020-01\nAA,-0.01"},
            {"file_id": 4, "csv_text": "2020-01,2020-13\n5,5"},
            {"file_id": 5, "csv_text": ""},
        ],
    ),
    "layer_reconciliation": example(
        ("home", "null_state", 1, 1, None),
        ("home", "null_value", 1, 1, None),
        ("home", "null_date", 1, 1, 4),
        ("home", "matched_many", 1, 1, 10),
        ("home", "unmatched", 2, 1, 27),
        ("rent", "matched_once", 2, 1, 2),
        ("rent", "null_state", 1, 1, 3),
        ("rent", "unmatched", 1, 0, 8),
        home=make_series(1, [10, 20])
        + make_series(2, [None], state_name=None, date=None)
        + make_series(2, [None, 4], date=None)
        + make_series(None, [7]),
        rent=make_series(1, [1]) * 2
        + make_series(1, {2: 3}, state_name=None)
        + make_series(None, [8]),
    ),
    "region_conflicts": example(
        (1, 2, 1, 1, True),
        (2, 0, 1, 2, True),
        (4, 0, 0, 1, False),
        home=make_series(1, [1], region_name="")
        + make_series(2, [1], state_name="aa")
        + make_series(3, [1], region_name="Gamma"),
        rent=make_series(1, [None], region_name="Alpha") + make_series(4, [1]),
        directory=make_directory_rows(1, 2, 3, 5),
    ),
    "series_gaps": example(
        ("home", 1, month_date(3), month_date(14), 12, 10, 20),
        ("home", 1, month_date(17), month_date(17), 1, 30, 40),
        home=make_panel({1: None, 2: 10, 15: 20, 16: 30, 17: 0, 18: 40, 19: -1}),
    ),
    "series_freshness": example(
        ("home", 1, month_date(1), month_date(6), 4, 0, 5, 2),
        ("home", 2, month_date(1), month_date(1), 1, 5, 9, 1),
        ("rent", 1, month_date(1), month_date(2), 2, 0, 3, 2),
        home=make_panel([5, 6, 5, None, 0, 5], [9]),
        rent=make_panel([3, 3]),
    ),
    # Ratios of exactly 1.5 and 0.5 are not flagged, and three neighbouring values are too few to detect a spike.
    "value_spikes": example(
        ("home", 1, month_date(3), 150.01, 100, 1.5001),
        ("home", 3, month_date(3), 49.99, 100, 0.4999),
        home=make_panel(
            *[[90, 99, value, 101, 110] for value in (150.01, 150, 49.99, 50)],
            [100, 100, 900, 100],
        ),
    ),
    "region_dimension": example(
        (1, 1, "Old", None, "AA", month_date(1), month_date(6), 2),
        (1, 2, None, None, "BB", month_date(6), month_date(7), 1),
        (1, 3, "Old", None, "AA", month_date(7), None, 1),
        home=make_series(1, {1: None, 5: 1, 6: 1}, region_name="Old")
        + make_series(1, {5: 1})
        + make_series(1, {6: 1}, state_name="BB"),
        rent=make_series(1, {1: 1}, state_name="ZZ")
        + make_series(1, {7: 1}, region_name="Old"),
    ),
}

REVISION_EXAMPLES = {
    "release_diff": example(
        (2, month_date(1), "revised", 100, 110, 0.1),
        (3, month_date(1), "revised", 0, -5, None),
        (4, month_date(1), "removed", 7, None, None),
        (5, month_date(1), "added", None, 0, None),
        home=make_panel([100.01], [100], [0], [7]),
        home_wide=[
            {"region_id": region, "m_2020_01_31": raw_value}
            for region, raw_value in enumerate(
                ["100.005", "1.1e2", " -5 ", "abc", "0"], 1
            )
        ],
    ),
    "revision_history": example(
        ("home", 1, month_date(1), 1, 20, 2, utc_timestamp(2), utc_timestamp(4)),
        ("home", 1, month_date(1), 2, None, 4, utc_timestamp(4), utc_timestamp(6)),
        ("home", 1, month_date(1), 3, 20, 0, utc_timestamp(6), None),
        value_updates=[
            update(update_id, amount, utc_timestamp(month))
            for update_id, (amount, month) in enumerate(
                [(20, 6), (10, 2), (20, 2), (20, 3), (None, 4), (None, 5)]
            )
        ],
    ),
    # The cutoff is exclusive, and a late-arriving older update never overwrites a newer one.
    "values_as_of": example(
        (dt.date(2025, 4, 1), "home", 1, month_date(1), 10, 1, 1),
        (dt.date(2025, 7, 1), "home", 1, month_date(2), 0, 2, 2),
        (dt.date(2025, 10, 1), "home", 1, month_date(1), 10, 1, 1),
        (dt.date(2026, 1, 1), "home", 1, month_date(1), 10, 1, 1),
        value_updates=[
            update(1, 10, utc_timestamp(3), received=utc_timestamp(4, -1)),
            update(2, 0, utc_timestamp(3), received=utc_timestamp(4), month=2),
            update(3, None, utc_timestamp(8), month=2),
            update(4, 99, utc_timestamp(2), received=utc_timestamp(11)),
        ],
    ),
    "revision_size": example(
        ("home", month_date(1), 3, 2, -0.1, 0.7 / 3, 0.5),
        value_updates=[
            update(update_id, amount, utc_timestamp(2), region=region)
            for update_id, (region, amount) in enumerate(
                [(1, 10), (1, 12), (1, 0), (2, 10), (2, 5), (3, 10), (3, 99), (3, 10)]
            )
        ],
    ),
}

# Regions 1 and 2 have identical returns for exactly 36 months. Region 3 is negatively correlated with them,
# region 4 is in another metro, and region 5 is one month short of the minimum overlap.
ALTERNATING_VALUES = [100, 110] * 18 + [100]
METRO_INPUTS = {
    "home": make_panel(
        ALTERNATING_VALUES,
        [3 * value for value in ALTERNATING_VALUES],
        [110, *ALTERNATING_VALUES],
        ALTERNATING_VALUES,
        ALTERNATING_VALUES[:-1],
    ),
    "directory": make_directory_rows(1, 2, 3, 5, metro_id=9)
    + make_directory_rows(4, metro_id=8),
}

COMOVEMENT_EXAMPLES = {
    "comovement_pairs": example((1, 2, 9, 36, 1), **METRO_INPUTS),
    "comovement_clusters": example(
        (1, 9, 1, 2),
        (2, 9, 1, 2),
        (3, 9, 3, 1),
        (4, 8, 4, 1),
        (5, 9, 5, 1),
        **METRO_INPUTS,
    ),
}

EXAMPLES = (
    GROWTH_EXAMPLES
    | VALUATION_EXAMPLES
    | GEOGRAPHY_EXAMPLES
    | TIER_EXAMPLES
    | CYCLE_EXAMPLES
    | AUDIT_EXAMPLES
    | REVISION_EXAMPLES
    | COMOVEMENT_EXAMPLES
)

"""Compare analyses that cannot be expressed in SQL with naive reference implementations."""

import math
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from rooftree.analytics import indexes, queries, summaries, trends
from rooftree.functions.months import month_number_of
from rooftree.operators.series import aggregate_monthly_home_values
from rooftree.runtime.session import create_small_dataframe
from rooftree.sources.tables import read_table
from tests.support import run_sql, make_series_frame


@pytest.fixture(scope="module")
def series(spark, data_dirs):
    """Return the monthly series from the "awkward" dataset, plus very short and very sparse series."""
    values = defaultdict(dict)
    for region, month, cents in aggregate_monthly_home_values(
        read_table(spark, data_dirs["awkward"], "home_history")
    ).collect():
        values[region][month] = cents
    values[901] = {360: 1_000_000, 361: 3_000_000, 659: 2_000_000}
    values[902] = {400: 100, 401: 900, 402: 200}
    values[903] = {400: 100, 500: 200}
    values[904] = {month: 1000 + month for month in range(400, 413)}
    values[905] = {month: 1000 + month for month in range(400, 412)}
    return {region: dict(sorted(months.items())) for region, months in values.items()}


def test_trends_match_dense_least_squares_fit(spark, series):
    expected = {}
    for region, values in series.items():
        if len(values) >= 3:
            offsets = np.array(list(values)) - min(values)
            identity = np.eye(offsets[-1] + 1)
            design = np.vstack(
                [identity[offsets], math.sqrt(129_600) * np.diff(identity, 2, axis=0)]
            )
            target = np.append(
                np.log(list(values.values())), np.zeros(len(identity) - 2)
            )
            trend = np.exp(np.linalg.lstsq(design, target)[0][offsets]) / 100
            expected |= {(region, month): level for month, level in zip(values, trend)}

    rows = trends.decompose_trend_cycle(make_series_frame(spark, series)).collect()
    actual = {
        (row.region_id, month_number_of(row.date)): row.trend_value for row in rows
    }
    assert actual == pytest.approx(expected, rel=1e-8)
    assert all(
        row.cycle_ratio == pytest.approx(float(row.home_value) / row.trend_value)
        for row in rows
    )


def reference_min_cost(changes):
    @cache
    def min_cost_from(start):
        if start == len(changes):
            return 0
        ends = range(start + 12, len(changes) + 1)
        return min(
            (
                changes[start:end].var() * (end - start) + 0.0003 + min_cost_from(end)
                for end in ends
            ),
            default=1e9,
        )

    return min_cost_from(0)


def test_growth_regimes_minimize_cost_and_cover_all_changes(spark, series):
    regimes = defaultdict(list)
    for row in (
        trends.detect_growth_regimes(make_series_frame(spark, series))
        .orderBy("start_month")
        .collect()
    ):
        regimes[row.region_id].append(row)
    assert max(map(len, regimes.values())) > 3

    for region, values in series.items():
        changes = {
            month: math.log(cents / values[month - 1])
            for month, cents in values.items()
            if month - 1 in values
        }
        if len(changes) < 12:
            assert region not in regimes
            continue
        covered_months, cost = [], 0
        for row in regimes[region]:
            months = [
                m
                for m in changes
                if month_number_of(row.start_month)
                <= m
                <= month_number_of(row.end_month)
            ]
            segment = np.array([changes[month] for month in months])
            assert row.change_count == len(months) >= 12
            assert row.annual_factor == pytest.approx(
                math.exp(12 * segment.mean()), rel=1e-10
            )
            covered_months = covered_months + months
            cost = cost + segment.var() * len(segment) + 0.0003
        assert covered_months == list(changes)
        assert cost == pytest.approx(
            reference_min_cost(np.array(list(changes.values()))), abs=1e-12
        )


def make_zip_directory(spark, states):
    rows = [(region, "zip", state) for region, state in states.items()]
    return create_small_dataframe(
        spark, rows, "region_id bigint, region_type string, state_name string"
    )


def test_panel_index_matches_fixed_effects_regression(spark, series):
    states = {region: "AA" if region % 3 else "BB" for region in series if region < 900}
    expected = {}
    for state in ("AA", "BB"):
        points = [
            (r, m, cents)
            for r in states
            if states[r] == state
            for m, cents in series[r].items()
        ]
        regions, months, cents = map(np.array, zip(*points))
        calendar, counts = np.unique(months, return_counts=True)
        design = np.hstack(
            [months[:, None] == calendar[:-1], regions[:, None] == np.unique(regions)]
        )
        effects = [
            *np.linalg.lstsq(design.astype(float), np.log(cents))[0][
                : len(calendar) - 1
            ],
            0,
        ]
        expected |= {
            (state, m, count): 100 * math.exp(effect)
            for m, count, effect in zip(calendar, counts, effects)
        }

    rows = indexes.fit_panel_index(
        make_series_frame(spark, series), make_zip_directory(spark, states)
    ).collect()
    actual = {
        (row.state, month_number_of(row.date), row.region_count): row.index_value
        for row in rows
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_panel_index_covers_only_months_connected_to_latest_month(spark):
    series = {
        1: {1: 100, 3: 200},
        2: {3: 50, 9: 100},
        3: {2: 70, 4: 80},
        4: {5: 10},
        5: {1: 5, 2: 6},
        6: {7: 1},
    }
    directory = make_zip_directory(
        spark, {1: "AA", 2: "AA", 3: "AA", 4: "AA", 5: "BB", 6: "BB"}
    )
    rows = indexes.fit_panel_index(
        make_series_frame(spark, series), directory
    ).collect()
    actual = {(row.state, month_number_of(row.date)): row.index_value for row in rows}
    assert actual == pytest.approx(
        {("AA", 1): 25, ("AA", 3): 50, ("AA", 9): 100, ("BB", 7): 100}
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    values = np.random.default_rng(4).lognormal(17, 0.5, 30_000).round(-4).astype(int)
    states = {region: "AA" if region > 2 else "BB" for region in range(20_000)} | {
        20_000: None
    }
    monthly = make_series_frame(
        spark, {region: {600: cents} for region, cents in enumerate(values)}
    ).repartition(5)
    groups = {"all": values, "AA": values[3:20_000], "BB": values[:3]}
    rows = summaries.estimate_value_quantiles(
        monthly, make_zip_directory(spark, states)
    ).collect()
    assert len(rows) == 15
    for row in rows:
        group, cents, quantile = (
            groups[row.area],
            int(row.home_value * 100),
            row.percentile / 100,
        )
        assert row.region_count == len(group) and cents in group
        assert (group <= cents).sum() >= (quantile - 0.01) * len(group) - 1
        assert (group < cents).sum() <= (quantile + 0.01) * len(group) + 1


@pytest.mark.parametrize("data", ["awkward", "large"])
def test_approx_region_counts_are_close_to_exact_counts(spark, data_dirs, data):
    sql = """
        SELECT metric, state_name, year(date) AS y, count(*) AS row_count, count(DISTINCT region_id) AS regions
        FROM (SELECT 'home' AS metric, * FROM home_history UNION ALL SELECT 'rent', * FROM rent_history)
        WHERE COLUMNS(['region_id', 'state_name', 'date', 'home_value']) IS NOT NULL
        GROUP BY metric, CUBE (state_name, y)
    """
    exact = {
        tuple(key): counts
        for *key, counts in _with_counts(run_sql(sql, data_dirs[data]))
    }
    estimated = _with_counts(
        queries.approx_region_counts(spark, data_dirs[data]).toArrow()
    )
    assert len(estimated) == len(exact)
    for *key, (row_count, region_count) in estimated:
        assert row_count == exact[tuple(key)][0]
        assert region_count == pytest.approx(exact[tuple(key)][1], rel=0.03, abs=1)


def _with_counts(table):
    return [(*row[:3], row[3:]) for row in zip(*table.to_pydict().values())]

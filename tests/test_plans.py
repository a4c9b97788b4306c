"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from rooftree.catalog import QUERIES
from rooftree.metrics import RENT
from rooftree.operators.deliveries import Deliveries
from rooftree.operators.reshape import unpivot_with_raw_ids, parse_valid_cells
from rooftree.sources.tables import read_table
from rooftree.sources.wide_csv import read_panel
from tests.support import executed_plan, new_session_with_settings

PER_REGION_QUERIES = """
    calendar_growth fill_gaps market_phases drawdown_recovery momentum seasonal_index long_run_growth series_gaps
    value_spikes affordability_pressure valuation_vs_history ratio_with_latest_rent home_rent_lead_lag tier_divergence
""".split()


@pytest.fixture(scope="module")
def plan_of(spark, data_dirs):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = new_session_with_settings(spark, settings)
    return lambda name: executed_plan(QUERIES[name](session, data_dirs["small"]))


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("name", PER_REGION_QUERIES)
def test_per_region_queries_shuffle_at_most_twice(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) <= 2
    assert "partial_max" in plan
    assert not re.search("Join|Python|Pandas|region_name", plan)
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(\w+_value,0", plan)


def test_growth_mart_uses_one_shuffle_and_one_lag(plan_of):
    plan = plan_of("yoy_growth")
    assert (count_shuffles(plan), plan.count("lag(")) == (1, 1)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("growth_top_bottom"))


def test_constraint_checks_scan_each_table_once(plan_of):
    assert plan_of("check_column_constraints").count("FileScan") == 2


def test_panel_with_enough_input_splits_loads_without_shuffle(spark, data_dirs):
    session = new_session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "100"}
    )
    plan = executed_plan(
        parse_valid_cells(
            unpivot_with_raw_ids(read_panel(session, data_dirs["awkward"], RENT)),
            "rent_value",
        )
    )
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_dq_report_scans_each_history_once_without_joins(plan_of):
    plan = plan_of("dq_report")
    assert (plan.count("FileScan"), count_shuffles(plan)) == (2, 3)
    assert "Join" not in plan and "Window" not in plan


def test_delivery_values_and_faults_reuse_parsed_files(spark, data_dirs):
    with Deliveries.stored(
        read_table(spark, data_dirs["awkward"], "landed_files")
    ) as deliveries:
        for plan in map(executed_plan, (deliveries.values(), deliveries.faults())):
            assert count_shuffles(plan) == 0 and "csv_text" not in plan

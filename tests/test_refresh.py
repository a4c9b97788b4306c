"""Tests for the monthly refresh: output, failure recovery, quality gate and publishing."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from rooftree.functions.headers import HeaderRules
from rooftree.metrics import HOME, RENT, TIME_SERIES_MART
from rooftree.operators.reshape import HeaderError
from rooftree.plans import layers
from rooftree.plans import refresh as refresh_module
from rooftree.plans.refresh import RefreshJob, RefreshStopped
from rooftree.sources.warehouse import Warehouse
from rooftree.sources.wide_csv import CsvSource
from tests.support import collect_multiset

EXPECTED_MART = {
    (1, "Alpha", "AA", dt.date(2020, 1, 31), 240000, 1000, 20.0): 1,
    (1, "Alpha", "AA", dt.date(2020, 2, 29), 252000, 0, None): 1,
    (1, "Alpha", "AA", dt.date(2020, 3, 31), 264000, None, None): 1,
    (2, "Beta", "BB", dt.date(2020, 1, 31), 120000, 500, 20.0): 1,
    (2, "Beta", "BB", dt.date(2020, 3, 31), Decimal("180000.01"), None, None): 1,
}


@pytest.fixture
def refresh(warehouse, release):
    return RefreshJob(
        warehouse, *[CsvSource(str(path)) for path in release], retry_wait=0
    )


def edit(file, old, new):
    file.write_text(file.read_text().replace(old, new))


def make_failing_callback(table, *errors):
    pending_errors = list(errors)

    def on_table(written_table, _rows):
        if written_table == table and pending_errors:
            raise pending_errors.pop()

    return on_table


def collect_tables(warehouse):
    return {name: collect_multiset(warehouse.read(name)) for name in warehouse.tables}


def test_stopped_run_resumes_without_rerunning_completed_tasks(
    spark, refresh, warehouse, tmp_path
):
    with pytest.raises(RefreshStopped):
        replace(
            refresh,
            parallel=False,
            on_table=make_failing_callback(HOME.staging_table, RefreshStopped()),
        ).run()
    completed_tables = warehouse.tables
    assert refresh.status == "unfinished"
    assert (
        HOME.raw_table in completed_tables
        and HOME.staging_table not in completed_tables
    )

    replace(refresh, warehouse=Warehouse(spark, warehouse.root)).run()
    assert {
        name: warehouse.tables[name] for name in completed_tables
    } == completed_tables
    uninterrupted_job = replace(
        refresh, warehouse=Warehouse(spark, str(tmp_path / "uninterrupted"))
    )
    uninterrupted_job.run()
    assert collect_tables(warehouse) == collect_tables(uninterrupted_job.warehouse)


def test_stopped_run_restarts_when_source_changes(refresh, warehouse, release):
    with pytest.raises(RefreshStopped):
        replace(
            refresh,
            on_table=make_failing_callback(HOME.staging_table, RefreshStopped()),
        ).run()
    edit(release[1], "abc", "7100")
    refresh.run()
    assert warehouse.read(RENT.raw_table).count() == 6
    assert {row.finished_in_run for row in refresh.task_summary().collect()} == {1}


def test_failed_task_is_retried_once_after_five_minutes(
    warehouse, refresh, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(refresh_module, "sleep", retry_delays.append)
    default_job = RefreshJob(warehouse, refresh.home, refresh.rent)
    with pytest.raises(OSError):
        replace(
            default_job,
            on_table=make_failing_callback(RENT.raw_table, OSError(), OSError()),
        ).run()
    assert (retry_delays, default_job.status) == ([300], "unfinished")
    replace(
        default_job, on_table=make_failing_callback(RENT.raw_table, OSError())
    ).run()
    assert (retry_delays, default_job.status) == ([300, 300], "succeeded")
    assert collect_multiset(warehouse.read(TIME_SERIES_MART)) == EXPECTED_MART


def test_invalid_header_on_empty_column_fails_and_preserves_raw_table(
    spark, warehouse, refresh
):
    panel = refresh.home.read(spark)
    assert layers.load_raw(warehouse, panel, HOME) == 7
    with pytest.raises(HeaderError, match="2020-13-01"):
        layers.load_raw(
            warehouse, panel.selectExpr("*", "string(NULL) AS `2020-13-01`"), HOME
        )
    assert warehouse.read(HOME.raw_table).count() == 7


def test_load_raw_accepts_any_column_order_and_type(spark, warehouse):
    panel = spark.sql(
        "SELECT 1.5D AS `2020-02`, 'x' AS `a.b`, double('NaN') AS `2020`, 7 AS RegionID, 'y' AS date"
    )
    layers.load_raw(warehouse, panel, HOME)
    assert collect_multiset(warehouse.read(HOME.raw_table)) == {
        (7, None, None, None, None, dt.date(2020, 2, 1), 1.5): 1
    }


def test_same_size_edit_in_source_folder_restarts_refresh(refresh, release, tmp_path):
    (tmp_path / "homes").mkdir()
    part_file = tmp_path / "homes" / "part.csv"
    part_file.write_text(release[0].read_text())
    refresh = replace(refresh, home=CsvSource(str(part_file.parent)))
    with pytest.raises(RefreshStopped):
        replace(
            refresh,
            on_table=make_failing_callback(HOME.staging_table, RefreshStopped()),
        ).run()
    edit(part_file, "240000", "940000")
    refresh.run()
    assert (
        refresh.warehouse.read(TIME_SERIES_MART).filter("home_value = 940000").count()
        == 1
    )


def test_header_rules_resolve_ambiguous_header_and_keep_extra_ids(refresh, release):
    edit(release[0], "RegionType", "Area-Code")
    with pytest.raises(HeaderError, match="Area-Code"):
        refresh.run()
    id_columns = ("RegionID", "SizeRank", "RegionName", "Area-Code", "StateName")
    replace(refresh, home_rules=HeaderRules(id_columns, keep_extra_ids=True)).run()
    assert collect_multiset(
        refresh.warehouse.read(HOME.raw_table).select("region_type", "area_code")
    ) == {(None, "state"): 7}
    assert collect_multiset(refresh.warehouse.read(TIME_SERIES_MART)) == EXPECTED_MART


def test_load_raw_rejects_extra_id_that_collides_with_raw_column(spark, warehouse):
    panel = spark.sql("SELECT '1' AS RegionID, 'today' AS Date, '5' AS `2020-01-31`")
    with pytest.raises(HeaderError, match="name date is taken"):
        layers.load_raw(warehouse, panel, HOME, HeaderRules(keep_extra_ids=True))

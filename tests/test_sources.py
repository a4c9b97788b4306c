"""Tests for CSV, JSON and JDBC round trips, partition pruning and data skipping."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, timestamp_micros

from rooftree.functions.money import from_cents
from rooftree.functions.months import month_end
from rooftree.metrics import HOME, METRICS, RENT
from rooftree.operators import reshape
from rooftree.operators.layers import build_staging_table
from rooftree.operators.series import aggregate_monthly_home_values
from rooftree.sources.database import URL_SETTING, Database
from rooftree.sources.layout import (
    PartitionLayout,
    get_latest_date,
    read_by_state_and_date,
    read_date_range,
    replace_clustered,
    replace_with_layout,
    replace_raw,
)
from rooftree.sources.queries import scan_metric_sources
from rooftree.sources.snapshots import read_snapshot, write_snapshot
from rooftree.sources.tables import read_table
from rooftree.sources.wide_csv import CsvSource, read_panel, write_csv
from tests.support import collect_multiset, get_scan_metric, new_session_with_settings


@pytest.fixture
def history(spark, data_dirs):
    return read_table(spark, data_dirs["awkward"], "home_history")


def test_csv_round_trip_preserves_text_but_reads_empty_strings_as_null(
    spark, data_dirs, tmp_path
):
    panel = read_panel(spark, data_dirs["awkward"], HOME)
    restored = write_csv(panel, str(tmp_path / "panel")).read(spark)
    assert restored.columns == panel.columns
    assert collect_multiset(restored) == collect_multiset(
        reshape.cast_columns_to_string(panel).replace("", None)
    )


def test_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "january.csv").write_text("RegionID,2020-01-31\n1,100\n")
    (tmp_path / "february.csv").write_text("RegionID,2020-02-29\n1,200\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        CsvSource(str(tmp_path)).read(spark).collect()


def test_csv_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path):
    (tmp_path / "short.csv").write_text(
        '\ufeffRegionID,RegionName,2020-01-31\n1,"Alpha, A, A"\n'
    )
    (tmp_path / "long.csv").write_text(
        "RegionID,RegionName,2020-01-31\n7,Alpha, 12,100\n"
    )
    padded = CsvSource(str(tmp_path / "short.csv")).read(spark)
    assert (padded.columns[0], padded.count(), collect_multiset(padded)) == (
        "RegionID",
        1,
        {("1", "Alpha, A, A", None): 1},
    )
    with pytest.raises(PySparkException, match="starts with 7 has more fields"):
        CsvSource(str(tmp_path / "long.csv")).read(spark).collect()


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("columns", [["RegionID", "StateName"], ["2020-01-31"], []])
def test_csv_rejects_extra_fields_regardless_of_column_pruning(
    spark, tmp_path, columns, multiline
):
    (tmp_path / "long.csv").write_text(
        "RegionID,RegionName,StateName,2020-01-31\n7,Alpha, X,AA,100\n"
    )
    with pytest.raises(PySparkException, match="starts with 7 has more fields"):
        CsvSource(str(tmp_path), multiline).read(spark).select(*columns).collect()


def test_single_source_scan_returns_all_cells(spark, data_dirs):
    cells = scan_metric_sources(spark, data_dirs["awkward"], [RENT])
    assert collect_multiset(cells.select("metric")) == {
        ("rent",): 6 * read_panel(spark, data_dirs["awkward"], RENT).count()
    }
    assert cells.columns[-3:] == ["Metro", "date", "cell"]


def test_panel_export_round_trip_preserves_monthly_values(spark, history, tmp_path):
    monthly = aggregate_monthly_home_values(history)
    source = write_csv(
        reshape.pivot_months(monthly).repartition(3), str(tmp_path / "export")
    )
    reloaded = reshape.parse_valid_cells(
        reshape.unpivot_with_raw_ids(source.read(spark)), "value"
    ).select("region_id", "date", "value")
    assert collect_multiset(reloaded) == collect_multiset(
        monthly.select("region_id", month_end("month"), from_cents("cents"))
    )
    (header,) = {
        file.read_text().splitlines()[0] for file in Path(source.path).glob("*.csv")
    }
    assert header.startswith("RegionID,2014-01-31,2014-02-28,")


def test_string_cast_round_trip_preserves_rows(history):
    string_df = reshape.cast_columns_to_string(history)
    assert collect_multiset(
        string_df.select(*[col(name).cast(dtype) for name, dtype in history.dtypes])
    ) == collect_multiset(history)


@pytest.mark.parametrize("table", ["rent_wide", "value_updates"])
def test_snapshot_round_trip_preserves_schema_and_rows(
    spark, data_dirs, tmp_path, table
):
    source = read_table(spark, data_dirs["awkward"], table).withColumn(
        "at", timestamp_micros(lit(1))
    )
    write_snapshot(source, str(tmp_path / "snapshot"))
    restored = read_snapshot(spark, str(tmp_path / "snapshot"))
    assert restored.dtypes == source.dtypes
    assert collect_multiset(restored) == collect_multiset(source)


def test_lookups_match_source_filters_and_prune_partitions(history, warehouse):
    staged = build_staging_table(history, HOME.value_column)
    day = dt.date(2020, 2, 29)
    replace_with_layout(
        warehouse,
        "homes",
        staged,
        PartitionLayout(state_buckets=16, years_per_period=3),
    )
    total_files = len(warehouse.read("homes").inputFiles())
    for state in ("AA", "aa", "AA ", "", "B/=%"):
        actual = read_by_state_and_date(warehouse, "homes", state)
        assert collect_multiset(actual) == collect_multiset(
            staged.filter(staged.state == state)
        )
        assert 0 < get_scan_metric(actual, "numFiles") <= total_files / 3
    actual = read_by_state_and_date(warehouse, "homes", first_date=day, last_date=day)
    assert collect_multiset(actual) == collect_multiset(
        staged.filter(staged.date == day)
    )
    assert 0 < get_scan_metric(actual, "numFiles") <= total_files / 3


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.name)
def test_clustered_table_filters_skip_most_rows_before_and_after_compaction(
    spark, warehouse, data_dirs, metric
):
    staged = build_staging_table(
        read_table(spark, data_dirs["large"], f"{metric.name}_history"),
        metric.value_column,
    )
    for write in (
        lambda: replace_clustered(warehouse, "staged", staged),
        lambda: warehouse.compact("staged"),
    ):
        total_rows = write()
        for condition in (
            "date = '2024-06-30'",
            "date = '2024-06-30' AND state = 'QV'",
        ):
            actual = warehouse.read("staged").filter(condition)
            assert collect_multiset(actual) == collect_multiset(
                staged.filter(condition)
            )
            assert 0 < get_scan_metric(actual, "numOutputRows") < total_rows / 10


def test_clustered_table_view_preserves_columns_and_skips_other_years(spark, warehouse):
    df = spark.range(240, numPartitions=1).selectExpr(
        "id AS region_id",
        "add_months(date'2000-01-31', int(id % 120)) AS date",
        "if(id < 120, '', 'AA') AS state",
    )
    replace_clustered(warehouse, "homes", df)
    warehouse.expose("clustered", "homes")
    condition = "state = '' AND date BETWEEN '2000-03-01' AND '2000-04-30'"
    actual = spark.table("clustered.homes").filter(condition)
    assert collect_multiset(actual) == collect_multiset(df.filter(condition))
    assert get_scan_metric(actual, "numOutputRows") == 24


def test_raw_table_preserves_null_dates_and_prunes_by_year(history, warehouse):
    replace_raw(warehouse, "raw", history)
    assert collect_multiset(warehouse.read("raw")) == collect_multiset(history)
    assert get_latest_date(warehouse, "raw") == dt.date(2024, 12, 31)

    date_range = dt.date(2019, 7, 1), dt.date(2020, 6, 30)
    actual = read_date_range(warehouse, "raw", *date_range, state="AA")
    assert collect_multiset(actual) == collect_multiset(
        history.filter(history.date.between(*date_range) & (history.state_name == "AA"))
    )
    assert get_scan_metric(actual, "numFiles") == 2
    filtered = warehouse.read("raw").filter(
        "date BETWEEN '2020-01-01' AND '2020-12-31'"
    )
    assert len(filtered.collect()) == get_scan_metric(filtered, "numOutputRows")


class TestDatabase:
    @pytest.fixture
    def database(self, spark):
        return Database.embedded(spark)

    def test_replace_overwrites_schema(self, spark, database):
        assert database.replace("t", spark.range(3)) == 3
        assert (
            database.replace(
                "t", spark.sql("SELECT 1.25 AS amount, 'é ' AS `the name`")
            )
            == 1
        )
        assert collect_multiset(database.read("t")) == {(Decimal("1.25"), "é "): 1}

    def test_failed_load_preserves_existing_table(self, spark, database):
        database.replace("t", spark.range(3))
        failing_df = spark.range(100, numPartitions=4).selectExpr(
            "if(id < 90, id, raise_error('lost')) AS id"
        )
        for load in (database.replace, database.append):
            with pytest.raises(PySparkException, match="lost"):
                load("t", failing_df)
        assert database.read("t", split_by="id").count() == 3

    def test_append_creates_table_and_matches_columns_by_name(self, spark, database):
        database.append("t", spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c"))
        assert database.append("t", spark.sql("SELECT 30 AS c, 10 AS a")) == 1
        with pytest.raises(Py4JJavaError, match="not a column"):
            database.append("t", spark.sql("SELECT 4 AS d"))
        assert set(collect_multiset(database.read("t"))) == {(1, 2, 3), (10, None, 30)}

    def test_append_to_locked_table_fails_and_preserves_rows(self, spark, database):
        database.replace("t", spark.range(3))
        database._execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '1')"
        )
        with database._connect() as blocking_connection:
            blocking_connection.createStatement().execute(
                "ALTER TABLE t ADD COLUMN pending INT"
            )
            with pytest.raises(Py4JJavaError, match="lock could not be obtained"):
                database.has_table("t")
            with pytest.raises(Py4JJavaError, match="lock could not be obtained"):
                database.append("t", spark.range(1))
        assert database.read("t").count() == 3

    def test_append_does_not_drop_table_incorrectly_reported_missing(
        self, spark, database, monkeypatch
    ):
        database.replace("t", spark.range(3))
        original_has_table = database.has_table
        stub_results = [False]
        monkeypatch.setattr(
            database,
            "has_table",
            lambda name: (
                stub_results.pop() if stub_results else original_has_table(name)
            ),
        )
        with pytest.raises(Py4JJavaError, match="already exists"):
            database.append("t", spark.range(1))
        assert database.read("t").count() == 3

    def test_duplicate_rows_from_task_retry_are_not_published(
        self, spark, database, monkeypatch
    ):
        original_jdbc = DataFrameWriter.jdbc
        retry_batches = [spark.range(2)]

        def write_with_task_retry(writer, url, table, mode, properties):
            original_jdbc(writer, url, table, mode, properties)
            if retry_batches:
                original_jdbc(
                    retry_batches.pop().write, url, table, "append", properties
                )

        monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_task_retry)
        assert database.replace("t", spark.range(5)) == 5
        assert collect_multiset(database.read("t")) == collect_multiset(spark.range(5))

    def test_from_session_uses_configured_jdbc_url(self, spark):
        url = "jdbc:derby:memory:named_by_settings;create=true"
        Database.embedded(spark)
        Database.from_session(
            new_session_with_settings(spark, {URL_SETTING: url})
        ).replace("t", spark.range(2))
        assert Database(spark, url).read("t").count() == 2

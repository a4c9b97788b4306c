"""Helpers shared by the tests."""

import calendar
import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftree.runtime.session import (
    BLOCK_REGIONS,
    BROADCAST_ROWS,
    CHUNK_LINES,
    HOT_KEY_ROWS,
    create_small_dataframe,
)

# The tests run thousands of tiny jobs, which do not benefit from high parallelism, large buffers or repeated codegen.
# Without its native library, Hadoop spawns a `chmod` process per local file, and VFORK is the fastest launch mechanism.
FAST_STARTUP_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:InitialRAMPercentage=10 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.default.parallelism": "3",
    "spark.buffer.pageSize": "2m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}
TIGHT_LIMITS = {
    HOT_KEY_ROWS.key: "8",
    BROADCAST_ROWS.key: "0",
    BLOCK_REGIONS.key: "6",
    CHUNK_LINES.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def new_session_with_settings(spark, settings):
    """Create a session with isolated temporary views and the given settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def month_end(year, month):
    """Return the last day of the month. Months greater than 12 roll over into later years."""
    year = year + (month - 1) // 12
    month = (month - 1) % 12 + 1
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def make_series_frame(spark, series):
    """Build a monthly time series DataFrame from {region_id: {month number: cents}}."""
    rows = [
        (region, int(month), int(cents))
        for region, values in series.items()
        for month, cents in values.items()
    ]
    return create_small_dataframe(
        spark, rows, "region_id bigint, month int, cents bigint"
    )


def collect_multiset(frame):
    """Collect a DataFrame into a Counter of row tuples for order-independent comparison."""
    return Counter(map(tuple, frame.collect()))


def executed_plan(frame):
    """Execute the DataFrame and return its final physical plan as a string."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metric(frame, name):
    """Return a file scan metric. The DataFrame must already be collected and must not require a shuffle."""
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(name)
        .value()
    )


def run_sql(sql, data_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        assert actual[name].null_count == expected[name].null_count, name
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(f"{name}: {a} != {b}" for a, b in row_pairs if a[name] != b[name])
            )


def _sort_canonically(table):
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    non_float_columns = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    sort_keys = non_float_columns | {
        name: pc.round(column, 7)
        for name, column in columns.items()
        if name not in non_float_columns
    }
    return pa.table(columns).take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )

"""End-to-end batch jobs that run on the tables in a data directory.

Each job writes its tables to a scratch warehouse and returns the result read back from it. To persist the tables,
call the underlying jobs with your own `Warehouse` or use the CLI.
"""

import datetime as dt
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from rooftree.functions.headers import STANDARD_NAMES, HeaderRules
from rooftree.functions.months import utc_midnight
from rooftree.metrics import (
    GROWTH_MART,
    HOME,
    LAYER_TABLES,
    METRICS,
    RENT,
    TIME_SERIES_MART,
    Metric,
)
from rooftree.operators import reshape, series
from rooftree.operators.unions import union_all, union_with_labels
from rooftree.plans import (
    extract,
    incremental,
    landing,
    layers,
    regions,
    releases,
    revisions,
)
from rooftree.plans.refresh import RefreshJob, RefreshStopped
from rooftree.plans.sql_layer import EXAMPLE_LAYER, build_sql_layer, read_statements
from rooftree.runtime.scratch import create_scratch_folder
from rooftree.runtime.session import run_concurrently, create_small_dataframe
from rooftree.sources.layout import get_latest_date, read_date_range, replace_raw
from rooftree.sources.tables import read_histories, read_table
from rooftree.sources.warehouse import Warehouse
from rooftree.sources.wide_csv import SOURCE_HEADERS, land_panels, read_panel

SECOND_BATCH_FROM = dt.date(2025, 8, 1)
AUDIT_CUTOFFS = (
    dt.date(2025, 4, 1),
    dt.date(2025, 7, 1),
    dt.date(2025, 10, 1),
    dt.date(2026, 1, 1),
)
RAW_LOOKUP_DATES = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
RAW_LOOKUP_STATE_DATES = (dt.date(2019, 7, 1), dt.date(2020, 6, 30))

_CANDIDATE_RESULT_SCHEMA = (
    "candidate int, published boolean, failed_checks int, first_check string, first_table string, "
    "first_column string, live_candidate int, live_rows bigint"
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job from two wide CSV sources to the marts, and return its data quality report."""
    return RefreshJob(Warehouse.scratch(spark), *land_panels(spark, data_dir)).run()


def full_refresh_restart(
    spark: SparkSession, data_dir: str, stop_after: str = HOME.staging_table
) -> DataFrame:
    """Simulate failure recovery: interrupt the monthly job, resume it, and report which run completed each task."""

    def stop_after_table(table_name: str, _row_count: int) -> None:
        if table_name == stop_after:
            raise RefreshStopped(table_name)

    job = RefreshJob(Warehouse.scratch(spark), *land_panels(spark, data_dir))
    with suppress(RefreshStopped):
        replace(job, parallel=False, on_table=stop_after_table).run()
    resumed_job = replace(job, warehouse=Warehouse(spark, job.warehouse.root))
    resumed_job.run()
    return resumed_job.task_summary()


def refresh_with_own_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job on sources with an Area-Code id column, keep the extra ids, and summarize each table."""
    id_columns = (*STANDARD_NAMES, "Area-Code")
    home_rules, rent_rules = (
        HeaderRules(columns, keep_extra_ids=True)
        for columns in ((*id_columns, "CountyName"), id_columns)
    )
    warehouse = Warehouse.scratch(spark)
    sources = land_panels(
        spark, data_dir, headers=SOURCE_HEADERS | {"metro": "Area-Code"}
    )
    RefreshJob(warehouse, *sources, home_rules=home_rules, rent_rules=rent_rules).run()
    summaries = {name: _describe_regions(warehouse.read(name)) for name in LAYER_TABLES}
    return union_with_labels("table_name", summaries, fill_missing=True)


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both wide CSV sources to JSON snapshots and report the shape of each."""
    sources = {
        metric.name: source
        for metric, source in zip(METRICS, land_panels(spark, data_dir))
    }
    panels = extract.extract(spark, sources, create_scratch_folder(spark, "handoff"))
    return union_with_labels(
        "metric",
        {name: extract.describe_panel(panel) for name, panel in panels.items()},
    )


def snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both wide panels as JSON snapshots, read them back and profile every column."""
    panels = {
        metric.name: read_table(spark, data_dir, metric.panel_table)
        for metric in METRICS
    }
    restored = extract.snapshot_panels(
        spark, panels, create_scratch_folder(spark, "snapshots")
    )
    profiles = {
        name: extract.profile_columns(panel) for name, panel in restored.items()
    }
    return union_with_labels("metric", profiles)


def local_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two wide CSV sources into the raw tables only, and report the row counts."""
    home, rent = land_panels(spark, data_dir)
    row_counts = layers.load_raw_layer(
        Warehouse.scratch(spark), home.read(spark), rent.read(spark)
    )
    return create_small_dataframe(
        spark, row_counts.items(), "table_name string, rows_loaded bigint"
    )


def raw_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide home value panel into the typed, long-format raw table."""
    return _load_raw(spark, data_dir, HOME)


def raw_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide rent panel into the typed, long-format raw table."""
    return _load_raw(spark, data_dir, RENT)


def raw_layer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw tables and query each for its latest date, one year, and twelve months of its largest state."""
    warehouse = Warehouse.scratch(spark)
    layers.load_raw_layer(
        warehouse, *[read_panel(spark, data_dir, metric) for metric in METRICS]
    )

    def run_lookups(metric: Metric) -> DataFrame:
        name = metric.raw_table
        raw_rows = warehouse.read(name)
        latest_date = get_latest_date(warehouse, name)
        largest_state = (
            raw_rows.groupBy("state_name")
            .count()
            .dropna()
            .orderBy(desc("count"), "state_name")
            .first()
        )
        results = {"date_range": read_date_range(warehouse, name, *RAW_LOOKUP_DATES)}
        if latest_date:
            results["latest_date"] = read_date_range(
                warehouse, name, latest_date, latest_date
            )
        if largest_state:
            results["state_range"] = read_date_range(
                warehouse, name, *RAW_LOOKUP_STATE_DATES, largest_state.state_name
            )
        return union_with_labels("lookup", results).withColumnRenamed(
            metric.value_column, "amount"
        )

    return union_with_labels(
        "metric", {metric.name: run_lookups(metric) for metric in METRICS}
    )


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wide panel cells rejected by the raw layer, with reasons, so the source can be corrected."""
    panels = {metric.name: read_panel(spark, data_dir, metric) for metric in METRICS}
    invalid_cells = {
        name: reshape.find_invalid_cells(panel) for name, panel in panels.items()
    }
    return Warehouse.scratch(spark).store(
        "bad_cells", union_with_labels("metric", invalid_cells)
    )


def stg_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the home value staging table from the stored raw layer."""
    warehouse = Warehouse.scratch(spark)
    layers.build_staging(warehouse, read_table(spark, data_dir, "home_history"), HOME)
    return _read_warehouse_table(warehouse, HOME.staging_table)


def stg_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the rent staging table from the stored raw layer."""
    warehouse = Warehouse.scratch(spark)
    layers.build_staging(warehouse, read_table(spark, data_dir, "rent_history"), RENT)
    return _read_warehouse_table(warehouse, RENT.staging_table)


def mart_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of home value, rent and price-to-rent ratio per region and month."""
    warehouse = Warehouse.scratch(spark)
    layers.build_staging_layer(warehouse, *read_histories(spark, data_dir))
    layers.build_time_series_mart(warehouse)
    return _read_warehouse_table(warehouse, TIME_SERIES_MART)


def mart_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of year-over-year home value growth per region and month."""
    warehouse = Warehouse.scratch(spark)
    layers.build_staging(warehouse, read_table(spark, data_dir, "home_history"), HOME)
    layers.build_growth_mart(warehouse)
    return _read_warehouse_table(warehouse, GROWTH_MART)


def sql_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a layer from dependent SQL files and return its final table, a summary by state and year."""
    for name in ("home_history", "rent_history"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    warehouse = Warehouse.scratch(spark)
    statements = read_statements(EXAMPLE_LAYER)
    build_sql_layer(warehouse, statements)
    return warehouse.read(statements[-1].table)


def release_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived releases in order, rejecting any with far fewer regions or months than the live release."""
    return releases.replay_with_drift_limit(
        Warehouse.scratch(spark), read_table(spark, data_dir, "release_archive")
    )


def release_revision_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived releases in order, rejecting any that revises over 5% of a metric's live values by over 10%."""
    return releases.replay_with_revision_limit(
        Warehouse.scratch(spark), read_table(spark, data_dir, "release_archive")
    )


def release_rule_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived releases in order, rejecting any that violates the raw tables' key and length constraints."""
    return releases.replay_with_raw_rules(
        Warehouse.scratch(spark), read_table(spark, data_dir, "release_archive")
    )


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension (SCD Type 2): each region's name, type and state history with validity periods."""
    periods = regions.build_label_periods(*read_histories(spark, data_dir))
    return Warehouse.scratch(spark).store(regions.REGION_DIMENSION, periods)


def stack_metrics(
    spark: SparkSession, data_dir: str, further: Sequence[DataFrame] = ()
) -> DataFrame:
    """Union home values, rents and price tiers into one table with one row per metric, region and month.

    To add another dataset as a metric, pass its `series.select_observations` result in `further`.
    """
    tiers = series.tier_observations(read_table(spark, data_dir, "tier_history"))
    observations = union_all(
        [
            series.home_and_rent_observations(*read_histories(spark, data_dir)),
            tiers,
            *further,
        ]
    )
    return Warehouse.scratch(spark).store(
        "monthly_metrics", series.build_monthly_table(observations)
    )


def normalize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files with different months, date formats and id columns into one long-format table."""
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "landed_files")
    landing.load_deliveries(warehouse, files.select("file_id", "metric", "csv_text"))
    return warehouse.read(landing.LANDED_VALUES)


def unpivot_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files using explicit id columns and an extra date format to handle ambiguous headers."""
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "landed_files")
    rules = HeaderRules(
        id_columns=(*STANDARD_NAMES, "Metro", "Area-Code"), extra_formats=("MMM yyyy",)
    )
    output_id_columns = {
        "RegionID": "region_id",
        "Metro": "metro",
        "Area-Code": "area_code",
    }
    landing.load_deliveries(
        warehouse, files.select("file_id", "csv_text"), rules, output_id_columns
    )
    return warehouse.read(landing.LANDED_VALUES)


def merge_landed_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping deliveries into one table, keeping the latest release of each value."""
    warehouse = Warehouse.scratch(spark)
    landing.merge_deliveries(warehouse, read_table(spark, data_dir, "landed_files"))
    return warehouse.read(landing.MERGED_VALUES)


def upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, revised and withdrawn values into the stored histories."""
    warehouse = Warehouse.scratch(spark)
    incremental.initialize_current_values(warehouse, *read_histories(spark, data_dir))
    incremental.merge_updates(warehouse, read_table(spark, data_dir, "value_updates"))
    return incremental.read_active_values(warehouse)


def incremental_mart_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the price-to-rent mart over two batches, recomputing only the affected rows."""
    warehouse, (home, rent) = Warehouse.scratch(spark), read_histories(spark, data_dir)
    incremental.initialize_time_series(warehouse, home, rent)
    for batch in _split_update_batches(spark, data_dir):
        incremental.update_time_series(warehouse, home, rent, batch)
    return warehouse.read(incremental.CURRENT_TIME_SERIES)


def incremental_mart_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the growth mart over two batches, recomputing only the affected regions."""
    warehouse = Warehouse.scratch(spark)
    incremental.initialize_growth(
        warehouse, read_table(spark, data_dir, "home_history")
    )
    for batch in _split_update_batches(spark, data_dir):
        incremental.update_growth(warehouse, batch)
    return warehouse.read(incremental.CURRENT_GROWTH)


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the home values that the new release adds, removes and revises, before it replaces the current release."""
    new_release = reshape.parse_valid_cells(
        reshape.unpivot_with_raw_ids(read_panel(spark, data_dir, HOME)),
        HOME.value_column,
    )
    return revisions.diff_releases(
        read_table(spark, data_dir, "home_history"), new_release, HOME.value_column
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every published version of each value with its validity period."""
    versions = revisions.build_version_history(
        read_table(spark, data_dir, "value_updates")
    )
    return Warehouse.scratch(spark).store("value_versions", versions)


def values_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's latest known value as of the start of each quarter."""
    return revisions.get_latest_values_as_of(
        read_table(spark, data_dir, "value_updates"), AUDIT_CUTOFFS
    )


def revision_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much values are revised after first publication, to assess the reliability of recent months."""
    return revisions.compute_revision_statistics(
        read_table(spark, data_dir, "value_updates")
    )


def _load_raw(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    layers.load_raw(warehouse, read_panel(spark, data_dir, metric), metric)
    return _read_warehouse_table(warehouse, metric.raw_table)


def _describe_regions(df: DataFrame) -> DataFrame:
    """Return the row count, date range and value sum per region.

    Groups only by the id columns present, so most tables have a single numeric grouping key.
    """
    id_columns = [
        name for name in ("region_id", "area_code", "county_name") if name in df.columns
    ]
    value_column = (
        HOME.value_column if HOME.value_column in df.columns else RENT.value_column
    )
    return df.groupBy(*id_columns).agg(
        count("*").alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.sum(value_column).cast("decimal(38,2)").alias("value_sum"),
    )


def _split_update_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    updates = read_table(spark, data_dir, "value_updates")
    in_first_batch = updates.received_at < utc_midnight(lit(SECOND_BATCH_FROM))
    return [updates.filter(in_first_batch), updates.filter(~in_first_batch)]


def _read_warehouse_table(warehouse: Warehouse, name: str) -> DataFrame:
    warehouse.register(name)
    return warehouse.read(name)

"""Monthly refresh pipeline that builds validated marts from two wide CSV sources.

    extract_home -> load_home --+
                                +--> staging -> marts -> quality
    extract_rent -> load_rent --+

Each task's tables and completion marker are committed atomically, so an interrupted run can be resumed
from any point. Monthly scheduling is left to an external scheduler.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from rooftree.functions.headers import DEFAULT_HEADER_RULES, HeaderRules
from rooftree.metrics import (
    GROWTH_MART,
    HOME,
    LAYER_TABLES,
    METRICS,
    RENT,
    TIME_SERIES_MART,
    Metric,
)
from rooftree.operators.unions import union_all
from rooftree.plans import layers
from rooftree.quality.checks import failures
from rooftree.quality.suites import LAYER_SUITE
from rooftree.runtime.files import Folder
from rooftree.runtime.session import run_concurrently
from rooftree.sources.layout import read_in_chunks, replace_clustered
from rooftree.sources.warehouse import Warehouse
from rooftree.sources.wide_csv import CsvSource

log = logging.getLogger(__name__)

_RUN_METADATA_KEY = "refresh"

Writer = Callable[[str], int]


class RefreshStopped(Exception):
    """Raise from `on_table` to abort a run without retrying. The next run resumes the refresh."""


@dataclass(frozen=True)
class Task:
    """A pipeline step that replaces a group of tables atomically.

    `prepare` runs the shared setup and returns a function that writes one table and returns its row count.
    """

    name: str
    tables: Sequence[str]
    prepare: Callable[[Warehouse], Writer]

    @property
    def note(self) -> str:
        """The warehouse metadata key that stores the number of the run that completed this task."""
        return f"{_RUN_METADATA_KEY}.{self.name}"


@dataclass(frozen=True)
class RefreshJob:
    """A job that refreshes a warehouse from the home value and rent sources.

    A failed task is retried up to `retries` times, `retry_wait` seconds apart. Independent tables are written
    concurrently unless `parallel` is False. `on_table` is called with the name and row count of each table written.
    Each source's header rules can specify its ID columns and retain extra ones in the raw table.
    """

    warehouse: Warehouse
    home: CsvSource
    rent: CsvSource
    retries: int = 1
    retry_wait: float = 300
    parallel: bool = True
    on_table: Callable[[str, int], None] | None = None
    home_rules: HeaderRules = DEFAULT_HEADER_RULES
    rent_rules: HeaderRules = DEFAULT_HEADER_RULES

    def run(self) -> DataFrame:
        """Run all pending tasks and return the quality report, even if checks fail."""
        run_metadata = self._begin()
        *branches, downstream_tasks = self._chains()
        self._run_all(
            [partial(self._run_chain, chain, run_metadata["run"]) for chain in branches]
        )
        self._run_chain(downstream_tasks, run_metadata["run"])
        report = self.warehouse.read(layers.REPORT_TABLE)
        status = "failed" if failures(report, LAYER_SUITE) else "succeeded"
        self.warehouse.commit(
            notes={_RUN_METADATA_KEY: {**run_metadata, "status": status}}
        )
        self.warehouse.register(*LAYER_TABLES)
        return report

    @property
    def status(self) -> str | None:
        return get_refresh_status(self.warehouse)

    def task_summary(self) -> DataFrame:
        """Return the completing run number and total row count for each task of a finished refresh."""

        def summarize_task(task: Task) -> DataFrame:
            return union_all(
                [self.warehouse.read(table).select() for table in task.tables]
            ).agg(
                lit(task.name).alias("task"),
                lit(self.warehouse.notes[task.note])
                .cast("int")
                .alias("finished_in_run"),
                count("*").alias("row_count"),
            )

        return union_all(
            [summarize_task(task) for chain in self._chains() for task in chain]
        )

    def _chains(self) -> list[list[Task]]:
        """Return the two independent task chains, followed by the downstream chain that depends on both."""
        downstream_tasks = [
            Task(
                "staging",
                [metric.staging_table for metric in METRICS],
                _make_staging_writer,
            ),
            Task("marts", [TIME_SERIES_MART, GROWTH_MART], _make_mart_writer),
            Task("quality", [layers.REPORT_TABLE], _make_report_writer),
        ]
        return [
            _build_metric_tasks(HOME, self.home, self.home_rules),
            _build_metric_tasks(RENT, self.rent, self.rent_rules),
            downstream_tasks,
        ]

    def _begin(self) -> dict:
        """Resume an unfinished refresh if its sources and read options are unchanged; otherwise start a new one."""
        fingerprints = [
            Folder(self.warehouse.spark, source.path).fingerprint()
            for source in (self.home, self.rent)
        ]
        fingerprints += map(
            repr,
            (
                self.home.multiline,
                self.rent.multiline,
                self.home_rules,
                self.rent_rules,
            ),
        )
        run_metadata = {"sources": fingerprints, "run": 1, "status": "unfinished"}
        previous_run = self.warehouse.notes.get(_RUN_METADATA_KEY)
        if self.status == "unfinished" and previous_run["sources"] == fingerprints:
            run_metadata["run"] = previous_run["run"] + 1
            self.warehouse.commit(notes={_RUN_METADATA_KEY: run_metadata})
        else:
            cleared_markers = {
                task.note: None for chain in self._chains() for task in chain
            }
            self.warehouse.commit(
                notes={_RUN_METADATA_KEY: run_metadata, **cleared_markers}
            )
        return run_metadata

    def _run_chain(self, chain: list[Task], run: int) -> None:
        for task in chain:
            if self.warehouse.notes[task.note] is None:
                self._run_with_retries(task, run)

    def _run_with_retries(self, task: Task, run: int) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                with self.warehouse.draft() as transaction:
                    writer = task.prepare(transaction)
                    self._run_all(
                        [partial(self._write, writer, table) for table in task.tables]
                    )
                    transaction.commit(notes={task.note: run})
                return
            except Exception as error:
                if isinstance(error, RefreshStopped) or not retries_left:
                    raise
                log.warning(
                    "Task %s failed; retrying in %g s",
                    task.name,
                    self.retry_wait,
                    exc_info=True,
                )
                sleep(self.retry_wait)

    def _write(self, writer: Writer, table: str) -> None:
        row_count = writer(table)
        if self.on_table:
            self.on_table(table, row_count)

    def _run_all(self, jobs: list[Callable[[], None]]) -> None:
        if self.parallel:
            run_concurrently(self.warehouse.spark, *jobs)
        else:
            for job in jobs:
                job()


def get_refresh_status(warehouse: Warehouse) -> str | None:
    """Return the latest status: `succeeded`, `failed` (a quality check failed), `unfinished`, or None if never run."""
    return warehouse.notes.get(_RUN_METADATA_KEY, {}).get("status")


def _build_metric_tasks(
    metric: Metric, source: CsvSource, rules: HeaderRules
) -> list[Task]:
    def make_extract_writer(warehouse: Warehouse) -> Writer:
        return lambda table: warehouse.replace(table, source.read(warehouse.spark))

    def make_load_writer(warehouse: Warehouse) -> Writer:
        return lambda _: layers.load_raw(
            warehouse, warehouse.read(metric.panel_table), metric, rules
        )

    return [
        Task(f"extract_{metric.name}", [metric.panel_table], make_extract_writer),
        Task(f"load_{metric.name}", [metric.raw_table], make_load_writer),
    ]


def _make_staging_writer(warehouse: Warehouse) -> Writer:
    metrics = {metric.staging_table: metric for metric in METRICS}

    def write(table: str) -> int:
        return layers.build_staging(
            warehouse,
            read_in_chunks(warehouse, metrics[table].raw_table),
            metrics[table],
        )

    return write


def _make_mart_writer(warehouse: Warehouse) -> Writer:
    marts = layers.plan_marts(warehouse)
    return lambda table: replace_clustered(warehouse, table, marts[table])


def _make_report_writer(warehouse: Warehouse) -> Writer:
    return lambda _: layers.build_report(warehouse)

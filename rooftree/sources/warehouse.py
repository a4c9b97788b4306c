"""Named Parquet tables under one root location, with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a failure loses both. Here every
write goes to a new folder, and a small JSON manifest then records which folders make up each table. Readers
see either the old state or the new one. Files are never deleted.

Each table supports one writer at a time. Applications that write different tables can share a location if its
file system rejects renames onto an existing file, as HDFS does.
"""

import json
import logging
import re
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from typing import Any, TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, year
from pyspark.sql.types import StructType

from rooftree.functions.headers import quoted
from rooftree.functions.months import month_number
from rooftree.runtime.files import Folder
from rooftree.runtime.scratch import create_scratch_folder
from rooftree.runtime.session import create_small_dataframe

log = logging.getLogger(__name__)

_COMMITS_FOLDER = "_commits"
# Named like a partition column, so that Spark can discover partitions across the folders of several writes.
_WRITE_ID = "write_id"
# IDs, names and amounts rarely repeat within a page, so use Parquet v2 for its delta encodings.
_COMPRESSION_OPTIONS = {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
# Readers skip pages using min/max statistics, so sorted tables use small pages.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": 2000}

# Hidden partition columns, usable alongside a table's own. They are derived from `date` and not exposed to readers.
BY_YEAR, BY_MONTH = "date_year", "date_month"
_DATE_PARTITION_TRANSFORMS = {BY_YEAR: year, BY_MONTH: month_number}


class StoredTable(TypedDict):
    """A table's manifest entry. If partitioned, each of `folders` holds one value of the first partition column."""

    schema: dict
    base: str
    folders: list[str]
    partition_by: list[str]
    sort_by: list[str]


class Warehouse:
    """The tables stored under `root`, along with job metadata (`notes`) such as progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._commits = Folder(spark, f"{self.root}/{_COMMITS_FOLDER}")
        self._lock = threading.RLock()
        commit_versions = [
            int(name[:-5]) for name in self._commits.names() if name.endswith(".json")
        ]
        self._next_commit = max(commit_versions, default=0)
        self._latest: dict[str, dict] = {"tables": {}, "notes": {}}

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a commit log exists at this location."""
        return Folder(spark, root).contains(_COMMITS_FOLDER)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @property
    def tables(self) -> Mapping[str, StoredTable]:
        return {name: table for name, table in self._state()["tables"].items() if table}

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._state()["notes"]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to `partitions`. Later commits don't affect the result."""
        table = self.tables.get(name)
        if table is None:
            raise LookupError(f"There is no table {name} in {self.root}")
        schema = StructType.fromJson(table["schema"])
        folders = [
            path
            for path in table["folders"]
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if not table["partition_by"]:
            return reader.parquet(*folders)
        df = reader.option("basePath", table["base"]).parquet(*folders)
        return df.select(*map(quoted, schema.names))

    def partitions(self, name: str) -> set[int | None]:
        """Return the values of the first partition column, which must be an integer, without scanning the table."""
        return set(map(_parse_partition_value, self.tables[name]["folders"]))

    def unused_folders(self) -> list[str]:
        """List folders that no table references: those from superseded, failed or in-progress writes."""
        referenced = {
            folder for table in self.tables.values() for folder in table["folders"]
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

        def list_children(path: str) -> list[str]:
            return [
                f"{path}/{name}"
                for name in Folder(self.spark, path).names()
                if not name.startswith("_")
            ]

        write_paths = [
            path
            for table in list_children(self.root)
            for path in list_children(table)
            if f"/{_WRITE_ID}=" in path
        ]
        candidates = [
            folder
            for path in write_paths
            for folder in (
                list_children(path) if path in referenced_parents else [path]
            )
        ]
        return [folder for folder in candidates if folder not in referenced]

    def register(self, *names: str) -> None:
        """Register the tables as temporary views in this session."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def expose(self, database: str, *names: str) -> None:
        """Create permanent views over the tables' current snapshots in a catalog database, for other sessions."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name in names:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {_to_select_sql(self.tables[name])}"
            )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> int:
        """Replace a table's schema and rows. Returns the number of rows written."""
        table, row_count = self._write(name, rows, partition_by, sort_by)
        self.commit({name: table})
        return row_count

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table, register it as a temporary view, and read it back."""
        self.replace(name, rows)
        self.register(name)
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Append rows by column name, creating the table if needed. Returns the number of rows written.

        Columns missing from `rows` are filled with null. Columns not in the table's schema raise an error.
        """
        if name not in self.tables:
            return self.replace(name, rows, partition_by)
        return self._extend(name, rows, self.tables[name]["folders"])

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: Collection[int]
    ) -> int:
        """Overwrite the partitions matching `values` with `rows`, leaving other partitions' files untouched."""
        if name not in self.tables:
            return self.replace(name, rows, [column])
        table = self.tables[name]
        if table["partition_by"] != [column]:
            raise ValueError(f"{name} is not partitioned by {column}")
        return self._extend(
            name,
            rows,
            [
                path
                for path in table["folders"]
                if _parse_partition_value(path) not in values
            ],
        )

    def compact(self, name: str) -> int:
        """Compact a table's small files, preserving its partitioning and sort order. Returns the row count."""
        partition_by = self.tables[name]["partition_by"]
        sort_by = self.tables[name].get("sort_by", ())
        return self.replace(
            name,
            repartition_for_write(self.read(name), partition_by),
            partition_by,
            sort_by,
        )

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self.commit({name: None})

    @contextmanager
    def draft(self) -> Iterator["Warehouse"]:
        """Open a transaction whose changes are committed atomically on exit, or discarded on error."""
        transaction = _Transaction(self)
        yield transaction
        self.commit(**transaction.changes)

    def commit(
        self,
        tables: Mapping[str, StoredTable | None] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically publish fully written tables and update the metadata in `notes`."""
        with self._lock:
            while True:
                state = _merge_state(self._state(), tables, notes)
                # If another application committed this version first, retry on top of its commit.
                with suppress(FileExistsError):
                    return self._commits.create_text(
                        self._next_commit_name(), json.dumps(state)
                    )

    def _state(self) -> dict[str, dict]:
        with self._lock:
            while self._commits.contains(self._next_commit_name()):
                self._latest = json.loads(
                    self._commits.read_text(self._next_commit_name())
                )
                self._next_commit += 1
            return self._latest

    def _next_commit_name(self) -> str:
        return f"{self._next_commit:010d}.json"

    def _extend(self, name: str, rows: DataFrame, retained_folders: list[str]) -> int:
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        unknown_columns = [
            column for column in rows.columns if column not in schema.names
        ]
        if unknown_columns:
            raise ValueError(f"{name} has no column {', '.join(unknown_columns)}")
        new_entry, row_count = self._write(
            name, rows.to(schema), table["partition_by"], table.get("sort_by", ())
        )
        self.commit(
            {
                name: {
                    **table,
                    "folders": retained_folders
                    + (new_entry["folders"] if row_count else []),
                }
            }
        )
        return row_count

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
    ) -> tuple[StoredTable, int]:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a valid table name")
        base_path = f"{self.root}/{name}"
        path = f"{base_path}/{_WRITE_ID}=w{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = _with_partition_columns(rows, partition_by).observe(
            observation, count("*").alias("rows")
        )
        writer = observed_df.write
        if sort_by:
            writer = observed_df.sortWithinPartitions(
                *partition_by, *sort_by
            ).write.options(**_SORTED_WRITE_OPTIONS)
        writer.options(**_COMPRESSION_OPTIONS).parquet(
            path, partitionBy=list(partition_by)
        )
        folders = [path]
        if partition_by:
            entries = Folder(self.spark, path).names()
            folders = [
                f"{path}/{entry}"
                for entry in entries
                if entry.startswith(f"{partition_by[0]}=")
            ]
        schema = rows.schema.toNullable().jsonValue()
        table = StoredTable(
            schema=schema,
            base=base_path,
            folders=folders,
            partition_by=list(partition_by),
            sort_by=list(sort_by),
        )
        row_count = observation.get["rows"]
        log.info("Wrote %d rows for %s", row_count, name)
        return table, row_count


class _Transaction(Warehouse):
    """A transaction that writes data files to the parent warehouse's location but buffers its commits."""

    def __init__(self, parent: Warehouse):
        self.spark, self.root = parent.spark, parent.root
        self._parent = parent
        self._lock = threading.RLock()
        self.changes: dict[str, dict] = {"tables": {}, "notes": {}}

    def commit(
        self,
        tables: Mapping[str, StoredTable | None] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        with self._lock:
            self.changes = _merge_state(self.changes, tables, notes)

    def _state(self) -> dict[str, dict]:
        return _merge_state(self._parent._state(), **self.changes)


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that each table partition is written by as few tasks as its size allows."""
    return (
        _with_partition_columns(rows, partition_by)
        .hint("rebalance", *partition_by)
        .drop(*_DATE_PARTITION_TRANSFORMS)
    )


def _with_partition_columns(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return rows.withColumns(
        {
            name: transform("date")
            for name, transform in _DATE_PARTITION_TRANSFORMS.items()
            if name in partition_by
        }
    )


def _to_select_sql(table: StoredTable) -> str:
    folders = table["folders"]
    if table["partition_by"]:
        folders = {folder.rpartition("/")[0] for folder in folders}
        if len(folders) != 1:
            raise ValueError(
                f"A view can't show {table['base']}: its partitions are not those of a single write"
            )
    columns = ", ".join(quoted(field["name"]) for field in table["schema"]["fields"])
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{quoted(folder)}" for folder in folders
    )


def _parse_partition_value(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else int(value)


def _merge_state(
    state: dict[str, dict], tables: Mapping | None, notes: Mapping | None
) -> dict[str, dict]:
    return {
        "tables": {**state["tables"], **(tables or {})},
        "notes": {**state["notes"], **(notes or {})},
    }

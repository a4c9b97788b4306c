"""Loading tables into a relational database over JDBC, and reading them back."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from rooftree.runtime.scratch import create_scratch_folder
from rooftree.runtime.session import is_local_mode, create_small_dataframe

log = logging.getLogger(__name__)

_SETTINGS_PREFIX = "spark.rooftree.jdbc."
URL_SETTING = f"{_SETTINGS_PREFIX}url"

_BATCH_ROWS = 10_000
_MAX_LOAD_ATTEMPTS = 3
# SQLSTATE codes for a missing table in PostgreSQL, the X/Open standard and Derby.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42S02", "42X05")


class Database:
    """A JDBC client for a database with transactional DDL, such as PostgreSQL or Derby.

    Spark commits each partition separately, so a failed write would leave a partially loaded table. Rows are
    therefore written to a temporary table first, then swapped or copied into the target in one transaction.
    `properties` are JDBC connection settings such as `user`; `max_connections` limits read and write parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = max_connections

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database for trying out jobs in local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors can't see an embedded database; set {URL_SETTING}"
            )
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        scheme, _, folder = create_scratch_folder(spark, "database").partition(":")
        return cls(
            spark,
            f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{folder}/db;create=true",
        )

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database at `spark.rooftree.jdbc.url`, or an embedded one if that is unset.

        All other settings under `spark.rooftree.jdbc.` become connection properties.
        """
        settings = {
            key.removeprefix(_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(_SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        return cls(spark, url, settings) if url else cls.embedded(spark)

    def replace(self, table: str, rows: DataFrame) -> int:
        """Replace a table's schema and rows. Returns the number of rows written."""
        with self._side_table(table, rows) as (temp_table, row_count):
            drop_statements = [f"DROP TABLE {table}"] if self.has_table(table) else []
            self._execute(*drop_statements, self._rename(temp_table, table))
        return row_count

    def append(self, table: str, rows: DataFrame) -> int:
        """Append rows by column name, creating the table if needed. Returns the number of rows written."""
        columns = ", ".join(map(_quote_sql_identifier, rows.columns))
        with self._side_table(table, rows) as (temp_table, row_count):
            if self.has_table(table):
                self._execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {temp_table}",
                    f"DROP TABLE {temp_table}",
                )
            else:
                # If the table exists despite the check, the rename fails and its rows are preserved.
                self._execute(self._rename(temp_table, table))
        return row_count

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally partitioning the read on the numeric or date column `split_by`."""
        reader = self._reader().option("dbtable", _validate_table_name(table))
        if split_by:
            column = _quote_sql_identifier(split_by)
            bounds_query = (
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
            )
            lower_bound, upper_bound = (
                self._reader().option("query", bounds_query).load().first()
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self._connections,
                )
        return reader.load()

    def has_table(self, table: str) -> bool:
        """Return whether the table exists. Other read errors, such as a lock timeout, are re-raised."""
        with self._connect() as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {_validate_table_name(table)} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                    return False
                raise
            return True

    @contextmanager
    def _side_table(self, table: str, rows: DataFrame) -> Iterator[tuple[str, int]]:
        """Load rows into a temporary table and yield its name and row count. Drop the table on error."""
        temp_table = f"{_validate_table_name(table)}_load_{uuid.uuid4().hex[:12]}"
        try:
            yield temp_table, self._load_once_each(temp_table, rows)
        except Exception:
            if self.has_table(temp_table):
                self._execute(f"DROP TABLE {temp_table}")
            raise

    def _load_once_each(self, temp_table: str, rows: DataFrame) -> int:
        """Load rows and verify the row count, retrying on a mismatch.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        """
        expected_count = rows.count()
        # By default Spark declares non-nullable columns NOT NULL, which later appends could violate.
        empty_df = create_small_dataframe(self._spark, [], rows.schema.toNullable())
        for _ in range(_MAX_LOAD_ATTEMPTS):
            empty_df.write.jdbc(self._url, temp_table, "overwrite", self._properties)
            writer = rows.write.options(
                numPartitions=self._connections, batchsize=_BATCH_ROWS
            )
            writer.jdbc(self._url, temp_table, "append", self._properties)
            loaded_count = self._count(temp_table)
            if loaded_count == expected_count:
                return loaded_count
            log.warning(
                "%s holds %d rows instead of %d; loading it again",
                temp_table,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(
            f"{temp_table} never held the expected {expected_count} rows"
        )

    def _count(self, table: str) -> int:
        return (
            self._reader()
            .option("query", f"SELECT COUNT(*) AS n FROM {table}")
            .load()
            .first()[0]
        )

    def _rename(self, old_name: str, new_name: str) -> str:
        if self._url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(
            url=self._url, fetchsize=_BATCH_ROWS, **self._properties
        )

    def _execute(self, *statements: str) -> None:
        with self._connect() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connect(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", table):
        raise ValueError(f"{table!r} is not a valid table name")
    return table


def _quote_sql_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'

"""User-defined Spark SQL layers."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from rooftree.sources.warehouse import Warehouse

EXAMPLE_LAYER = Path(__file__).with_name("example_layer")


class StatementError(RuntimeError):
    """Raised when a SQL layer statement fails. Tables replaced by earlier statements are not rolled back."""


@dataclass(frozen=True)
class Statement:
    """A SQL query and the target table that its result overwrites."""

    table: str
    query: str


def read_statements(folder: str | Path) -> list[Statement]:
    """Read a folder's SQL files in numeric prefix order. For example, `010_stg_rents.sql` defines `stg_rents`.

    Each file holds one query, so no splitting is needed and semicolons in comments or string literals are safe.
    """
    numbered_statements = []
    for file in sorted(Path(folder).glob("*.sql")):
        match = re.fullmatch(r"([0-9]+)_(\w+)", file.stem)
        if not match:
            raise ValueError(f"{file} should be named <number>_<table>.sql")
        numbered_statements.append(
            (int(match[1]), Statement(match[2], file.read_text(encoding="utf-8")))
        )
    if not numbered_statements:
        raise FileNotFoundError(f"There are no .sql files in {folder}")
    return [
        statement
        for _, statement in sorted(numbered_statements, key=lambda entry: entry[0])
    ]


def build_sql_layer(
    warehouse: Warehouse, statements: Iterable[Statement]
) -> dict[str, int]:
    """Run the statements in order, overwriting each target table, and return the row count per table.

    Queries can read session views and warehouse tables, including the output of earlier statements.
    """
    warehouse.register(*warehouse.tables)
    row_counts = {}
    for number, statement in enumerate(statements, start=1):
        try:
            query = _substitute_settings(warehouse.spark, statement.query)
            row_counts[statement.table] = warehouse.replace(
                statement.table, warehouse.spark.sql(query)
            )
        except Exception as error:
            raise StatementError(
                f"Statement {number}, for table {statement.table}, failed: {error}"
            ) from error
        warehouse.register(statement.table)
    return row_counts


def _substitute_settings(spark: SparkSession, query: str) -> str:
    """Resolve `${spark.sql...}` placeholders. Spark's own substitution fails on settings left at their defaults."""
    return re.sub(
        r"\$\{(spark\.sql\.[\w.]+)\}",
        lambda match: spark.conf.get(match[1]) or "",
        query,
    )

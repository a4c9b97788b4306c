"""Tests for layers built from user-defined SQL files."""

import pytest
from rooftree.plans.sql_layer import (
    Statement,
    StatementError,
    build_sql_layer,
    read_statements,
)
from tests.support import collect_multiset


def test_files_run_in_numeric_order_without_splitting_on_embedded_semicolons(
    warehouse, tmp_path
):
    (tmp_path / "10_doubled.sql").write_text(
        "/* reads; the first */ SELECT text || text AS text FROM single;\n"
    )
    (tmp_path / "9_single.sql").write_text(
        "-- one; two\nSELECT 'a;b' AS text; -- done;\n"
    )
    for _ in range(2):
        assert build_sql_layer(warehouse, read_statements(tmp_path)) == {
            "single": 1,
            "doubled": 1,
        }
        assert collect_multiset(warehouse.read("doubled")) == {("a;ba;b",): 1}


def test_failed_statement_is_reported_and_aborts_layer_build(spark, warehouse):
    warehouse.replace("broken", spark.range(2))
    statements = [
        Statement("copied", "SELECT * FROM broken"),
        Statement("broken", "SELECT absent FROM copied"),
        Statement("unreached", "SELECT 1 AS n"),
    ]
    with pytest.raises(StatementError, match="Statement 2, for table broken"):
        build_sql_layer(warehouse, statements)
    assert {name: warehouse.read(name).count() for name in warehouse.tables} == {
        "copied": 2,
        "broken": 2,
    }


def test_read_statements_raises_on_missing_or_misnamed_files(tmp_path):
    with pytest.raises(FileNotFoundError):
        read_statements(tmp_path)
    (tmp_path / "unnumbered.sql").write_text("SELECT 1")
    with pytest.raises(ValueError, match="should be named"):
        read_statements(tmp_path)

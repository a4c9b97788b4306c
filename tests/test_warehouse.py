"""Tests for atomic writes to warehouse tables."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from rooftree.runtime.files import Folder
from rooftree.runtime.scratch import materialize, materialized, create_scratch_folder
from rooftree.sources.warehouse import Warehouse
from tests.support import collect_multiset


def make_failing_frame(spark):
    return spark.range(100, numPartitions=4).select(
        when(col("id") < 90, 0).otherwise(raise_error("lost"))
    )


def test_replace_overwrites_schema_and_data_and_returns_row_count(spark, warehouse):
    assert warehouse.replace("t", spark.range(3)) == 3
    assert warehouse.replace("t", spark.sql("SELECT 'a' AS `odd.name`")) == 1
    assert warehouse.read("t").columns == ["odd.name"]
    assert collect_multiset(Warehouse(spark, warehouse.root).read("t")) == {("a",): 1}


def test_reader_keeps_its_snapshot_after_replace(spark, warehouse):
    snapshot = warehouse.store("t", spark.range(3))
    warehouse.replace("t", snapshot.filter("id > 1"))
    assert (snapshot.count(), warehouse.read("t").count()) == (3, 1)


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace("t", make_failing_frame(spark))
    assert warehouse.read("t").count() == 3


def test_draft_commits_atomically(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    with pytest.raises(PySparkException), warehouse.draft() as draft:
        draft.replace("first", spark.range(3))
        draft.replace("second", make_failing_frame(spark))
    assert not reader.tables

    with warehouse.draft() as draft:
        draft.replace("first", spark.range(3))
        draft.replace("second", draft.read("first"))
        draft.commit(notes={"done": True})
        assert not reader.tables
    assert (set(reader.tables), reader.notes) == ({"first", "second"}, {"done": True})


def test_concurrent_commits_preserve_both_changes(spark, warehouse, monkeypatch):
    original_create_text = Folder.create_text
    concurrent_writers = [Warehouse(spark, warehouse.root)]

    def create_after_concurrent_commit(folder, name, text):
        if concurrent_writers:
            concurrent_writers.pop().commit(notes={"rival": 1})
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_after_concurrent_commit)
    warehouse.commit(notes={"own": 2})
    assert Warehouse(spark, warehouse.root).notes == {"rival": 1, "own": 2}


def test_append_matches_columns_by_name_and_preserves_existing_files(spark, warehouse):
    assert (
        warehouse.append("t", spark.sql("SELECT 1 AS id, 'a' AS name, 1.50 AS amount"))
        == 1
    )
    initial_files = set(warehouse.read("t").inputFiles())
    assert (
        warehouse.append(
            "t", spark.sql("SELECT 2.25 AS amount, explode(array(2, 2)) AS id")
        )
        == 2
    )
    assert collect_multiset(warehouse.read("t")) == {
        (1, "a", Decimal("1.50")): 1,
        (2, None, Decimal("2.25")): 2,
    }
    assert initial_files < set(warehouse.read("t").inputFiles())
    with pytest.raises(ValueError, match="no column colour"):
        warehouse.append("t", spark.sql("SELECT 3 AS id, 'red' AS colour"))


def test_compact_merges_files_and_preserves_rows(spark, warehouse):
    for _ in range(3):
        warehouse.append("t", spark.range(2))
    assert warehouse.compact("t") == 6
    assert (
        len(warehouse.read("t").inputFiles()),
        collect_multiset(warehouse.read("t")),
    ) == (1, {(0,): 3, (1,): 3})


def test_replace_partitions_overwrites_only_specified_partitions(spark, warehouse):
    warehouse.replace(
        "t",
        spark.sql("SELECT 'old' AS v, explode(array(1, 2, 3, 11)) AS part"),
        ["part"],
    )
    unchanged_files = {
        path
        for path in warehouse.read("t").inputFiles()
        if "/part=3/" in path or "/part=11/" in path
    }
    warehouse.replace_partitions(
        "t", spark.sql("SELECT 'new' AS v, 1 AS part"), "part", [1, 2]
    )
    assert set(collect_multiset(warehouse.read("t"))) == {
        ("new", 1),
        ("old", 3),
        ("old", 11),
    }
    assert warehouse.partitions("t") == {1, 3, 11}
    assert len(unchanged_files) == 2 and unchanged_files < set(
        warehouse.read("t").inputFiles()
    )


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, warehouse):
    warehouse.replace("plain", spark.range(2))
    warehouse.replace("plain", spark.range(3))
    warehouse.replace(
        "split", spark.sql("SELECT 'old' AS v, explode(array(1, 2)) AS part"), ["part"]
    )
    warehouse.replace_partitions(
        "split", spark.sql("SELECT 'new' AS v, 1 AS part"), "part", [1]
    )

    def list_parquet_files(*folders):
        return {
            file
            for folder in folders
            for file in Path(folder.removeprefix("file:")).rglob("*.parquet")
        }

    referenced_files = {
        Path(file.removeprefix("file:"))
        for name in warehouse.tables
        for file in warehouse.read(name).inputFiles()
    }
    assert len(warehouse.unused_folders()) == 2
    assert (
        list_parquet_files(*warehouse.unused_folders())
        == list_parquet_files(warehouse.root) - referenced_files
    )


def test_other_sessions_read_exposed_tables_by_name(spark, warehouse):
    for row_count in (3, 5):
        warehouse.replace("t", spark.range(row_count))
        warehouse.append("t", spark.range(1))
        warehouse.expose("exposed", "t")
        assert spark.newSession().table("exposed.t").count() == row_count + 1


def test_rejects_path_traversal_and_unknown_table_names(spark, warehouse):
    with pytest.raises(ValueError, match="not a valid table name"):
        warehouse.replace("../elsewhere", spark.range(1))
    with pytest.raises(LookupError, match="no table absent"):
        warehouse.read("absent")


def test_metadata_files_are_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note.json", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("note.json", "second")
    assert folder.read_text("note.json") == "première"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert Path(materialized_df.inputFiles()[0].removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and materialized_df.count() == 3
    assert not file.exists()

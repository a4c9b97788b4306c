"""CLI tests covering the initial load and downstream jobs."""

import pytest

from rooftree.cli import main
from rooftree.metrics import RENT, TIME_SERIES_MART
from rooftree.plans import landing
from rooftree.streaming import ingest


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def sources(release):
    return "--home", release[0], "--rent", release[1]


def test_invalid_release_fails_refresh_and_is_not_published(
    spark, run, sources, release
):
    assert run("refresh", *sources, "--candidate", 202001, "--database", "housing") == 0
    release[1].write_text("RegionID,StateName,2020-01-31\n")
    assert run("refresh", *sources, "--candidate", 202002, "--database", "housing") == 1
    assert spark.table(f"housing.{RENT.raw_table}").count() == 5


def test_landing_directory_supports_full_and_incremental_loads(
    run, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    for day, csv_text in enumerate(
        ["RegionID,2020-01\n1,5", "2020-02,RegionID\n6,1\n7,2", "RegionID,2020-01\n1,5"]
    ):
        (landing_dir / str(day)).mkdir(parents=True)
        (landing_dir / str(day) / "rents.csv").write_text(csv_text)
        assert run("ingest", "--landing", landing_dir, "--metric", "rent") == 0
    assert run("load-files", "--landing", landing_dir, "--metric", "rent") == 0
    assert sorted(
        row.amount for row in warehouse.read(ingest.INGESTED_VALUES).collect()
    ) == [5, 6, 7]
    assert sorted(
        row.amount for row in warehouse.read(landing.LANDED_VALUES).collect()
    ) == [5, 5, 6, 7]


def test_loads_ambiguous_headers_with_explicit_id_columns_and_date_format(
    run, warehouse, tmp_path
):
    (tmp_path / "homes.csv").write_text("RegionID,Area-Code,Jan 2020\n1,020,5")
    header_args = (
        "--id-column",
        "RegionID",
        "--id-column",
        "Area-Code",
        "--date-format",
        "MMM yyyy",
    )
    assert (
        run("load-files", "--landing", tmp_path, "--metric", "home", *header_args) == 0
    )
    (row,) = warehouse.read(landing.LANDED_VALUES).collect()
    assert (row.region_id, str(row.date), row.amount) == (1, "2020-01-01", 5)


def test_lists_queries_and_stores_results(run, warehouse, data_dirs, capsys):
    assert main(["list"]) == 0
    assert (
        "series_gaps                   Find the missing months"
        in capsys.readouterr().out
    )
    for name in ("series_gaps", "common_factors"):
        assert run("query", name, "--data", data_dirs["awkward"]) == 0
    assert set(warehouse.tables) == {"series_gaps", "common_factors", "factor_scores"}
    assert not any(warehouse.read(name).isEmpty() for name in warehouse.tables)


def test_database_export_requires_jdbc_url(run):
    with pytest.raises(SystemExit, match="jdbc.url"):
        run("to-database", TIME_SERIES_MART)

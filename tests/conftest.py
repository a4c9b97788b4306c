import os
from pathlib import Path

import pytest

from rooftree.runtime.session import build_session
from rooftree.sources.warehouse import Warehouse
from tests import awkward
from tests.support import FAST_STARTUP_SETTINGS, TIGHT_LIMITS, new_session_with_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        **FAST_STARTUP_SETTINGS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with low thresholds, so small inputs exercise the hot-key and large-table code paths."""
    return new_session_with_settings(spark, TIGHT_LIMITS)


class DataFolders(dict):
    """Resolve sample dataset paths lazily, skipping the requesting test if TEST_DATA_DIR is not set."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}[name],
            )
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories: edge-case tables, empty tables and the provided samples."""
    return DataFolders(
        awkward=awkward.write_tables(tmp_path_factory.mktemp("awkward")),
        empty=awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True),
    )


@pytest.fixture
def release(tmp_path):
    """Write a small synthetic release that passes validation and return its home value and rent CSV paths."""
    home_path = tmp_path / "home.csv"
    rent_path = tmp_path / "rent.csv"
    home_path.write_text(
        "RegionID,SizeRank,RegionName,RegionType,StateName,2020-01-31,2020-02-29,2020-03-31\n"
        "1,0,Alpha,state,AA,240000,252000,264000\n"
        "2,1,Beta,state,BB,120000,,180000.005\n"
        "3,2,Gamma,state,,90000,91000,NaN\n"
    )
    rent_path.write_text(
        "RegionID,SizeRank,RegionName,RegionType,StateName,2020-01-31,2020-02-29\n"
        "1,0,Alpha Rent,state,AA,1000,0\n"
        "2,1,Beta,state,BB,500,600\n"
        "4,3,Delta,state,DD,700,abc\n"
    )
    return home_path, rent_path


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))

"""Shared fixtures: a local Spark session and the test input and output directories."""

import os
from pathlib import Path

import pytest

from tableprep.session import build_session
from tableprep.sources.workspace import Workspace
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import large_table_paths


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tableprep-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_tables(edge_case_dir, small_dir, make_edge_case_tables(small_dir))
    return str(edge_case_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield

"""Shared fixtures: the Spark session and the input datasets for plans."""

import os
from pathlib import Path

import pytest

from cardrisk.folders import Folder
from cardrisk.operators import groups
from cardrisk.session import get_spark_session
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use an unusual time zone to catch calculations that use the session time zone instead of UTC.
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, monkeypatch) -> str:
    """Parametrize over all datasets, lowering the hot-key threshold for the edge-case dataset."""
    if request.param == "awkward":
        monkeypatch.setattr(groups, "HOT_KEY_ROWS", 36)
        monkeypatch.setattr(groups, "SAMPLED_SHARE", 0.5)
        monkeypatch.setattr(groups, "SAMPLED_ROWS_PER_LANE", 2)
    return request.getfixturevalue(f"{request.param}_dir")

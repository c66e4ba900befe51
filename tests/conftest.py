import os
from pathlib import Path

import pytest

from dimhistory.folders import Folder
from dimhistory.operators.skew import BROADCAST_BYTES_SETTING, MIN_HOT_ROWS_SETTING
from dimhistory.session import build_session
from tests.datasets import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        4, {"spark.driver.memory": "4g", "spark.ui.showConsoleProgress": "false"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Force the large-data code paths on small inputs: split hot keys and disable broadcasts."""
    settings(
        {
            MIN_HOT_ROWS_SETTING: 2,
            BROADCAST_BYTES_SETTING: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )

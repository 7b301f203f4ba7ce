import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tamiz.cluster import create_session_builder
from tamiz.operators.broadcasts import BROADCAST_SETTING
from tests import awkward_data


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder("tamiz-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # A time zone with a half-hour offset exposes jobs that fail to compute dates and hours in UTC.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to a corpus large enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a corpus that exceeds the vocabulary size limits."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty except the imported network weights."""
    empty_tables = {
        name: [] for name in awkward_data.tables() if name != "network_weights"
    }
    return awkward_data.write(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def data_with(tmp_path_factory):
    """Return a factory that writes the edge-case dataset, overriding the rows of the given tables."""
    return lambda **overrides: awkward_data.write(
        tmp_path_factory.mktemp("data"), **overrides
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configured(spark):
    """Return a context manager that sets Spark session configs and unsets them on exit."""

    @contextmanager
    def override_conf(settings: dict[str, str]):
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in settings:
                spark.conf.unset(key)

    return override_conf


@pytest.fixture
def nothing_fits_a_broadcast(configured):
    with configured(
        {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield

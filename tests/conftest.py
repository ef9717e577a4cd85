"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rosterflow.settings import COMPARISONS_SETTING, SLICE_ROWS_SETTING
from rosterflow.sources.dataset import Dataset
from tests import feeds

pytest.register_assert_rewrite("tests.comparing")

LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "5",
    COMPARISONS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with an unusual time zone to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_feed() -> dict[str, list[dict]]:
    return feeds.generate_edge_case_feed(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward_feed: dict, tmp_path_factory: pytest.TempPathFactory) -> str:
    return feeds.write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_feed)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return feeds.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that sets a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure: Callable) -> None:
    """Force large-data code paths on small inputs: key slicing, block splitting, shuffle joins."""
    for key, value in LARGE_DATA_SETTINGS.items():
        configure(key, value)


@pytest.fixture
def dataset_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable:
    """Return a factory that writes lists of rows as tables and loads them as a dataset."""

    def create_dataset(**tables: list[dict]) -> Dataset:
        return Dataset(
            spark, feeds.write_dataset(tmp_path_factory.mktemp("feed"), **tables)
        )

    return create_dataset

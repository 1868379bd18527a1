"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from quartercast.sources.tables import SCHEMAS
from tests.samples import EdgeCaseTableGenerator, append_table_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session with a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_large_data(configure: Callable[[str, str], None]) -> None:
    """Disable auto broadcast joins and partition coalescing to mimic plans for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the smallest realistic sample dataset."""
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a sample dataset with enough companies to train a model."""
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    """Generate edge-case tables with many nulls, NaNs, ties, duplicates and extreme values."""
    return EdgeCaseTableGenerator(seed=7).build()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_tables) -> str:
    """Create a data directory containing ``awkward_tables``."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.items():
        append_table_file(data_dir, name, rows[::2])
        append_table_file(data_dir, name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, awkward_tables) -> str:
    """Create a data directory with a saved model and otherwise empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_table_file(
            data_dir, name, awkward_tables[name] if name == "model_nodes" else []
        )
    return str(data_dir)

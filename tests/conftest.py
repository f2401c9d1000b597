import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quizcrate.runtime import session_builder
from tests import banks
from tests.banks import Bank


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks once. Its time zone observes DST, which must not affect results."""
    session = (
        session_builder("quizcrate-tests")
        .master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_bank(spark: SparkSession, data_root: Path) -> Bank:
    return Bank(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_bank(spark: SparkSession, data_root: Path) -> Bank:
    return Bank(spark, data_root / "sf0.1")


@pytest.fixture(scope="session")
def small_bank(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Bank:
    return Bank.of(spark, tmp_path_factory.mktemp("small"), **banks.small_rows())


@pytest.fixture(scope="session")
def dirty_bank(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Bank:
    return Bank.of(spark, tmp_path_factory.mktemp("dirty"), **banks.dirty_rows(seed=1))


@pytest.fixture(scope="session")
def empty_bank(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Bank:
    return Bank.of(spark, tmp_path_factory.mktemp("empty"))

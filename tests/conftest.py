"""Shared fixtures for the Spark session and feed directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import generate_edge_case_tables
from tests.support import as_if_huge, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_feeds() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_feeds() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiled(spark: SparkSession) -> Iterator[None]:
    with as_if_huge(spark):
        yield

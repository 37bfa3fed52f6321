"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_dataset import build_edge_case_tables
from tests.builders import write_dataset
from wickhouse.plans.sandbox import create_empty_warehouse
from wickhouse.plans.warehouse import Warehouse
from wickhouse.registry import QUERIES
from wickhouse.session import tune_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a half-hour offset and DST; neither may affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield tune_local_session(session)
    session.stop()


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_query(spark, tmp_path):
    """Run a query by name on a dataset containing only the given rows."""
    return lambda name, **tables: QUERIES[name](
        spark, write_dataset(tmp_path, **tables)
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return create_empty_warehouse(spark)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic sample and the edge-case dataset."""
    return request.getfixturevalue(request.param)

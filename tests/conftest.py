"""Fixtures for the shared Spark session and the datasets used in end-to-end query tests."""

import os
from pathlib import Path

import pytest

from quirelake.session import build_session
from quirelake.sources.lake import Lake
from tests.ragged import write_empty_tables, write_ragged_tables

DEFAULT_DATA_SETS = ["sf0.01", "ragged"]
GENERATED_DATA_SETS = {"ragged": write_ragged_tables, "empty": write_empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="check queries on this data set: ragged, empty, or a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("data") or DEFAULT_DATA_SETS
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone far from UTC, with DST, exposes any dependence on the session time zone.
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("quirelake tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, data_root, small_dir, tmp_path_factory):
    if request.param not in GENERATED_DATA_SETS:
        return str(data_root / request.param)
    output_dir = str(tmp_path_factory.mktemp(request.param))
    GENERATED_DATA_SETS[request.param](small_dir, output_dir)
    return output_dir


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))

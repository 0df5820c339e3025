"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os

import pytest

from tests.awkward import write_edge_case_dataset
from tripmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving; results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return _sample_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return _sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dataset() -> str:
    return _sample_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["awkward_dataset", "medium_dataset"])
def dataset(request) -> str:
    """Parametrize a test over the edge-case dataset and a realistic one."""
    return request.getfixturevalue(request.param)

"""Shared fixtures for the Spark session and the test extract directories."""

import os
from pathlib import Path

import pytest

from starlayer.plans.warehouse import Warehouse
from starlayer.session import build_session
from tests.made_up import (
    generate_edge_case_tables,
    generate_skewed_tables,
    write_extracts,
)

# The tests run thousands of tiny jobs, so runtime is dominated by compiling and explaining plans, not by the data.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


def shared_extracts_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **FAST_STARTUP_CONF,
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_extracts():
    return shared_extracts_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_extracts():
    return shared_extracts_dir("sf0.01")


@pytest.fixture(scope="session")
def large_extracts():
    return shared_extracts_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_extracts(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def lopsided_extracts(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("lopsided"), generate_skewed_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)

from __future__ import annotations

import os
from pathlib import Path

import pytest

from chartlake.session import build_session
from chartlake.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import ExpectedResults

# The tests run thousands of tiny jobs, which finish faster with the JVM's C1 compiler than with the optimizing C2.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark):
    return Lake.fresh(spark)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_expected(sample_dir):
    return ExpectedResults(sample_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_expected(odd_dir):
    return ExpectedResults(odd_dir)

"""Shared Spark session, snapshot and warehouse fixtures."""

import sys

import pytest
from pyspark.sql import SparkSession

from cupel.session import build_session
from tests.odd_rows import EDGE_CASE_TABLES, generate_fuzzed_tables
from tests.support import FaultInjectingWarehouse, data_folder, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth it for thousands of tiny jobs, and each file write forks a process.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            + (
                " -Djdk.lang.Process.launchMechanism=VFORK"
                if sys.platform == "linux"
                else ""
            )
        ),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled, to exercise the large-data code paths used on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def either(request) -> SparkSession:
    """Run a test against both the small-data and the large-data code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": data_folder("sf0.001"),
        "odd": write_snapshot(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES),
        "random": write_snapshot(
            tmp_path_factory.mktemp("random"), generate_fuzzed_tables(seed=1)
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> FaultInjectingWarehouse:
    return FaultInjectingWarehouse(spark, tmp_path / "warehouse")

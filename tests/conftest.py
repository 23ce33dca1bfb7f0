from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_shop import edge_case_tables
from tests.support.tables import write_landing_tables
from tillroll import build_session
from tillroll.session import apply_defaults

# The tests run many tiny queries, which finish long before the JVM's optimising JIT compiler pays off.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=1g -Xms2g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark) -> SparkSession:
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled to mimic large inputs."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the landing table directory of the sample retail dataset (10,000 orders)."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def land(tmp_path_factory):
    """Return a factory that writes rows as landing tables and returns their directory. Omitted tables are empty."""
    return lambda **tables: write_landing_tables(
        tmp_path_factory.mktemp("landed"), **tables
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")

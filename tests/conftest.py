from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from clicktide.operators.timeline import MIN_SLICE_ROWS_SETTING
from clicktide.session import settings
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, so compilation and class loading dominate the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONF)
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Results must not depend on the time zone, so use one with a half-hour offset and daylight saving time.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Force timelines to split even small inputs into slices, as they would for a skewed key."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "4"}):
        yield

"""Shared fixtures for Spark sessions, data directories and query plans."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from sensorweave.operators.skew import ROWS_PER_GROUP_SETTING
from sensorweave.session import start_session
from tests import odd_rows
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with a DST gap on 2025-03-09, which must not affect any result."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            # Skip checksum sidecar files to speed up writes of small tables.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables with a low skew threshold and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_GROUP_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample data for about 200 stations."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.all_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table except ``measurands`` is empty."""
    tables = {
        name: rows if name == "measurands" else []
        for name, rows in odd_rows.all_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def explain(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    """Provide a function that returns a DataFrame's physical plan."""

    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def executed_plan(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    """Provide a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan

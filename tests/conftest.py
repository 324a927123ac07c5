"""Shared pytest fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from hirelake.operators.skew import HOT_KEY_ROWS, MIN_INPUT_BYTES
from hirelake.session import build_session
from hirelake.sources.buckets import MIN_BUCKETED_BYTES
from hirelake.tables import Tables
from tests.odd_data import generate_edge_case_exports
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def salting_spark(spark):
    """Return a session that forces large-scale plans: bucketing, no auto-broadcast and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_INPUT_BYTES.name, "0")
    session.conf.set(HOT_KEY_ROWS.name, "6")
    session.conf.set(MIN_BUCKETED_BYTES.name, "0")
    return session


@pytest.fixture(params=["spark", "salting_spark"])
def either_spark(request):
    """Run a test with and without salting."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_exports(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def exports(tmp_path_factory):
    """Return a factory that writes test rows to a new export directory. Omitted tables and fields are empty."""
    return lambda **rows_by_table: write_exports(
        tmp_path_factory.mktemp("exports"), **rows_by_table
    )


@pytest.fixture
def tables(spark, exports):
    """Return a factory that builds ``Tables`` from test rows."""
    return lambda **rows_by_table: Tables.from_exports(spark, exports(**rows_by_table))

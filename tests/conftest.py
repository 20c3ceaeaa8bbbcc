"""Shared fixtures for the SparkSession and test data directories."""

import os

import pytest
from pyspark import cloudpickle

import tests
from docsink.session import build_session
from tests.awkward_tables import make_edge_case_tables, write_tables

# Stub targets are defined in the tests, so pickle them by value to ship them to the executors.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries and an unusual time zone that must not affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny plans, which the optimizing JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    """Return a directory of edge-case tables with the same schemas as the sample tables."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), sample_dir, make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    """Return a directory where all tables are empty except the index catalog and load configs."""
    nonempty = ("index_catalog", "load_configs")
    tables = {
        name: rows if name in nonempty else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), sample_dir, tables)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

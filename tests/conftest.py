"""Shared Spark session and dataset fixtures."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gatekit.plans.store import Store
from gatekit.sources.table import Table
from tests import awkward_data

# The suite runs thousands of tiny jobs, which finish faster with JIT optimization limited.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose session time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return dataset paths by name: the provided scale factors, edge cases and an empty dataset."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    folders = {
        scale_factor: data_dir / scale_factor
        for scale_factor in ("sf0.001", "sf0.01", "sf0.1")
    }
    folders["awkward"] = awkward_data.write(tmp_path_factory.mktemp("awkward"))
    folders["empty"] = awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})
    return {name: str(folder) for name, folder in folders.items()}


@pytest.fixture
def table(spark, tmp_path):
    """Return a handle to a table that does not exist yet."""
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def schema():
    """Return a catalog schema name unique to the test."""
    return f"models_{uuid.uuid4().hex}"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session options for the duration of the test."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

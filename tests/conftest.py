import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loopwatch.operators.lookup import BROADCAST_LIMIT_KEY
from tests import plants
from tests.comparison import get_query_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.ui.retainedExecutions", 10)
        .config("spark.sql.ui.explainMode", "simple")
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to the smallest sample plant dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.001"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write a small plant dataset of edge-case rows and return its path."""
    return plants.write(
        tmp_path_factory.mktemp("odd"), **plants.make_edge_case_tables()
    )


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session options, and restore the original values after the test."""
    original_values = {}

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins to simulate a plant whose catalogs are too large to broadcast."""
    configure(BROADCAST_LIMIT_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan before each checkpoint, since downstream plans only show it as a scan."""
    df_type, captured = type(spark.range(0)), []
    checkpoint = df_type.checkpoint
    monkeypatch.setattr(
        df_type,
        "checkpoint",
        lambda df: captured.append(get_query_plan(df)) or checkpoint(df),
    )
    return captured


@pytest.fixture
def all_plans(spark, monkeypatch, plans):
    """Extend `plans` to also capture the physical plan of each Parquet write."""
    writer_type = type(spark.range(0).write)
    parquet = writer_type.parquet
    monkeypatch.setattr(
        writer_type,
        "parquet",
        lambda self, path: plans.append(get_query_plan(self._df))
        or parquet(self, path),
    )
    return plans


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Write a plant dataset with empty tables and return its path."""
    return plants.write(tmp_path_factory.mktemp("empty"))

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nearmark.operators import ordering
from nearmark.operators.search import PILOT_SIZE_SETTING
from nearmark.operators.side_input import BLOCK_SIZE_SETTING
from nearmark.runtime import BROADCAST_LIMIT_SETTING
from nearmark.sinks.vector_files import SHARD_SIZE_SETTING
from tests import awkward_rows
from tests.brute_force import Tables
from tests.making import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    with SparkSession.builder.master("local[*,2]").config(
        map=settings
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(tmp_path_factory, data_folder):
    """Write the smallest generated tables (sf0.001) with edge-case rows added to each."""
    generated_dir = data_folder / "sf0.001"
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        on_top_of=generated_dir,
        **awkward_rows.make_edge_case_rows(),
    )


@pytest.fixture(scope="session")
def expected(tables):
    return Tables(tables)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def cramped(configure, monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(ordering, "LARGEST_WINDOW_ROWS", 100)
    configure(
        {
            BROADCAST_LIMIT_SETTING: 0,
            BLOCK_SIZE_SETTING: 20_000,
            PILOT_SIZE_SETTING: 0,
            SHARD_SIZE_SETTING: 3_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )


@pytest.fixture
def interpreted(configure):
    """Disable codegen, which would dominate the runtime of tests that run many jobs on a few rows."""
    configure(
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    )

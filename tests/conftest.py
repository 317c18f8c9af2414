import os
from pathlib import Path

import pytest

from encore.operators import partitioning
from encore.session import start_session
from encore.storage.locations import Location
from tests.awkward import write_edge_case_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_root) -> str:
    """Path to generated tables with enough training accounts to evaluate a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small tables in which nearly every value is an edge case."""
    return write_edge_case_sources(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so small shuffles keep many partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def large_lookups(configure, many_tasks, monkeypatch):
    """Treat every lookup table as too large to broadcast, and a key with 500 rows as skewed."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(partitioning, "MAX_LOOKUP_BYTES", 0)
    monkeypatch.setattr(partitioning, "PROBE_FRACTION", 0.5)
    monkeypatch.setattr(partitioning, "HEAVY_KEY_ROWS", 500)

import os
from pathlib import Path

import pytest

from riskflow.session import build_session
from riskflow.sources.prediction_log import ServingStore
from riskflow.sources.registry import Registry
from riskflow.sources.tables import read_table
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "riskflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def training_rows(spark, awkward_dir):
    return read_table(spark, awkward_dir, "training_rows")


@pytest.fixture
def registry(spark, awkward_dir, tmp_path):
    """Return a writable copy of the edge-case registry, with version 9 in production."""
    return Registry(spark, awkward_dir).copy_to(str(tmp_path / "registry"))


@pytest.fixture
def empty_registry(spark, tmp_path):
    return Registry(spark, str(tmp_path / "empty-registry"))


@pytest.fixture
def store(spark, tmp_path):
    return ServingStore(spark, str(tmp_path / "store"))

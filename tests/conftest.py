"""Shared fixtures: the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from cabrank import session
from cabrank.sources.schemas import INPUTS
from tests.odd_inputs import write_edge_case_inputs
from tests.support import settings, write_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark = (
        session.session_builder(local_cores=8)
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small inputs exercise the code paths for very large ones."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        session.BROADCAST_BYTES.key: 0,
        session.HEAVY_KEY_ROWS.key: 10,
        session.VECTOR_BLOCK_ROWS.key: 12,
        session.VECTOR_LOOKUP_ROWS.key: 12,
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture
def data(tmp_path):
    """Return a function that writes all input tables (empty unless given) and returns their directory."""

    def write_tables(**tables):
        for name in INPUTS:
            write_input(tmp_path, name, tables.get(name, []))
        return str(tmp_path)

    return write_tables


def sample_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the folder of sample data"
    )
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("odd-inputs")
    write_edge_case_inputs(input_dir)
    return str(input_dir)

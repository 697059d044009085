"""Shared fixtures: a local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from paddock.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=8, app_name="paddock-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-tests-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)

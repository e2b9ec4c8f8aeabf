"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and odd
table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shopframe.session import build_session
from shopframe.sources.tables import open_database


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("shopframe-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopframe-test-"))
    yield session
    session.stop()


@pytest.fixture
def database(spark) -> str:
    """A new, empty catalog database."""
    return open_database(spark)


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)

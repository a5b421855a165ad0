"""Shared fixtures: one local Spark session, and the folder of generated test tables.

The test tables live under the folder named by the environment variable
``TEST_DATA_DIR`` (which holds ``sf0.001``, ``sf0.01`` and ``sf0.1``).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from voltline.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="voltline-tests", shuffle_partitions=4, checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)

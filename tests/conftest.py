"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from comparing import data_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelrank-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")

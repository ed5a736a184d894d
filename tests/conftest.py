"""Shared fixtures: one local Spark session and the sample-data folders.

The folder holding the samples (sf0.001, sf0.01, sf0.1 and the small odd-case
copy) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from benchmart.session import tune


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("benchmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    tune(session)
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh scratch folder per test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")

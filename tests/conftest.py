"""Shared Spark session and sample-data locations for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadpulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("roadpulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new empty folder for one test."""
    return tempfile.mkdtemp(prefix="roadpulse-case-")


def sample_folder(scale: str) -> str:
    """Folder of the sample tables at one scale, e.g. ``sf0.001`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)

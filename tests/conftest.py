"""Shared fixtures: a local Spark session and the table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and the small
``odd`` set with NULLs, repeated rows and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test table sets")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinerate-test-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")

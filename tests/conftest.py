"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventflow-tests-")
    session = build_session("local[4]", "eventflow-tests", 8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")

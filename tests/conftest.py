"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``
table sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from tessera.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables() -> str:
    return data_dir()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", app_name="tessera-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()

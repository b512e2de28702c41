"""Shared Spark session and test-data locations.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls and repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from farebox.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="farebox-tests-")
    session = build_session("local[8]", app_name="farebox-tests",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")

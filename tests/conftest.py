"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 (and ``odd``) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from vigil.session import build_session
    os.environ.setdefault("PYTHONPATH", str(ROOT))
    session = build_session("local[4]", "vigil-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(ROOT),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vigil-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return str(data_dir() / "odd")

"""Shared fixtures: one local session and the landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from kontor.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; it must be set, there is no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    s = build_session("kontor-tests", master="local[*]",
                      conf={"spark.sql.shuffle.partitions": "8",
                            "spark.ui.enabled": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        # Only tests pick their own folder; a cluster names a shared one.
        folder = tempfile.mkdtemp(prefix="kontor-tests-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    yield s

"""Shared fixtures: one local Spark session and the stored table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Python workers start from the JVM's environment, so the package must be on their path too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)

@pytest.fixture(scope="session")
def spark():
    from panelsift.session import build_session

    session = build_session("local[*]", shuffle_partitions=8, app_name="panelsift-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelsift-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    from folders import folder

    return folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from folders import folder

    return folder("odd")


@pytest.fixture()
def scratch():
    """A fresh folder for files one test writes."""
    return tempfile.mkdtemp(prefix="panelsift-test-")

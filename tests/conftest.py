from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TESTS = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, REPO)
sys.path.insert(0, TESTS)
# Python workers start from the JVM's environment, so they need the same path.
os.environ["PYTHONPATH"] = os.pathsep.join([REPO, TESTS, os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)

from macrolens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="macrolens-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")

"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from kestrel.session import build_session
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="kestrel-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path

"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os

import pytest

from factorlake.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "factorlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")

"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from ackline import Broker
from ackline.session import create_local_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(task_attempts=2)
    session.sparkContext.setLogLevel("OFF")
    # Results must not depend on the time zone, so use one whose offset shifts hours and dates.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the directory of the largest sample, enough to fill a sketch or evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small multi-file tables of edge-case rows and return their directory."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7), n_files=4
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty versions of the edge-case tables and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {}, n_files=1)


@pytest.fixture
def broker(tmp_path):
    return Broker(str(tmp_path / "broker"))

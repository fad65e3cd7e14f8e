"""Shared fixtures: one local Spark session for the whole run and the folder of landed test tables."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from newsloom.session import build_session

# Python-side datetimes from collect() follow the process zone; pin it so they read as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]", shuffle_partitions=4, app="newsloom-tests", checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints"))
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd), named by TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return str(data_root / "odd")

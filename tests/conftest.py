"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count

import pytest

from tastekin.session import build_session
from tastekin.settings import HOT_KEY_ROWS, NEIGHBOUR_FAN_OUT, TILE_PRODUCTS
from tastekin.sources.batches import AppendTable
from tests.awkward import generate_edge_case_tables
from tests.folders import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            # Use a zone far from UTC to catch dates mistakenly computed in the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower thresholds so small tables exercise the code paths for large, skewed data."""
    configure(
        {
            HOT_KEY_ROWS.key: 30,
            TILE_PRODUCTS.key: 1500,
            NEIGHBOUR_FAN_OUT.key: 500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a context manager that simulates a crash after ``n_writes`` new batches are written."""
    original_write = AppendTable.write

    @contextmanager
    def inject_crash(n_writes):
        write_counter = count(1)

        def write_and_crash(table, batch_id, rows):
            is_new = batch_id not in table.batches()
            original_write(table, batch_id, rows)
            if is_new and next(write_counter) >= n_writes:
                raise OSError("simulated power cut")

        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "write", write_and_crash)
            yield

    return inject_crash


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

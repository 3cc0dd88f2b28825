import os

import pytest

from radiocov.session import build_session
from radiocov.sources import scratch
from radiocov.sources.warehouse import Update, Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes any expression that converts wall-clock times.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def scratch_folder(tmp_path, monkeypatch):
    """Provide an empty scratch root isolated to the current test."""
    folder = tmp_path / "scratch"
    folder.mkdir()
    monkeypatch.setattr(scratch, "scratch_root", lambda spark: str(folder))
    return folder


@pytest.fixture
def meanwhile(monkeypatch):
    """Simulate a concurrent writer by running a job just before the next update commits."""
    pending_jobs = []
    original_publish = Update._publish

    def publish_after_concurrent_job(update: Update) -> None:
        if pending_jobs:
            pending_jobs.pop()()
        original_publish(update)

    monkeypatch.setattr(Update, "_publish", publish_after_concurrent_job)
    return pending_jobs.append


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

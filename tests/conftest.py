"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tests.rows import generate_dirty_tables
from tests.support import write_archive
from tillhouse.plans.backfill import load_star
from tillhouse.plans.lake import Lake
from tillhouse.session import build_session
from tillhouse.sources.archive import Archive
from tillhouse.sources.landing import Landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so run in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Test data is tiny, so verbose query plans, one task per file and large memory pages only add overhead.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.files.minPartitionNum": "2",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to an archive with fourteen months of realistic sales data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_lake(spark, sample_dir, tmp_path_factory) -> Lake:
    lake = Lake(spark, tmp_path_factory.mktemp("sample_lake"))
    load_star(lake, Archive(spark, sample_dir))
    return lake


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small archive with many nulls, malformed values, duplicates and ties, and return its path."""
    return write_archive(tmp_path_factory.mktemp("messy"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path / "landing")


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(original_settings)

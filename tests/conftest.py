"""Shared fixtures: one local Spark session, the test-data folders and DuckDB."""

from __future__ import annotations

import os
import tempfile

import pytest

from marquee.session import build_session

PROJECT_TABLES = ("listing_pages", "page_responses", "genre_lists", "landing_files")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    session = build_session(
        "local[4]", "marquee-tests", 4,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="marquee-case-")

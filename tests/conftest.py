"""Fixtures shared by all tests."""

import os
import sys
from pathlib import Path

import pytest

from billrelay.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for every local file. VFORK halves the run time.
        settings["spark.driver.extraJavaOptions"] = (
            "-Djdk.lang.Process.launchMechanism=VFORK"
        )
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])

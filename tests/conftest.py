"""Shared pytest fixtures for the SparkSession and test directories."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from tests.made_up import write_tables
from tillhouse import Settings
from tillhouse.jobs import JOBS
from tillhouse.session import start_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "50",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes synthetic rows as raw tables and returns their directory."""
    return partial(write_tables, tmp_path / "raw")


@pytest.fixture
def job(spark, tables):
    """Return a function that runs a named job on synthetic tables."""
    return lambda name, settings=Settings(), **rows: JOBS[name](
        spark, tables(**rows), settings
    )


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return settings with a per-test output directory."""
    return Settings(out_dir=str(tmp_path / "warehouse"))

"""Shared fixtures for Spark sessions and input data."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import tables
from viewmart import build_session, open_star


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Return a session that plans small tables like large ones: no auto-broadcast joins or partition coalescing.

    Its time zone is far from UTC and has a DST gap on a date used in the dirty tables.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_folder(tmp_path_factory) -> str:
    return tables.write_input_tables(
        tmp_path_factory.mktemp("rough"), tables.generate_dirty_rows()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return tables.write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def hand_folder(tmp_path_factory) -> str:
    return tables.write_input_tables(
        tmp_path_factory.mktemp("hand"), tables.HANDWRITTEN_ROWS
    )


@pytest.fixture
def hand_star(spark, hand_folder):
    return open_star(spark, hand_folder)


@pytest.fixture(scope="session")
def on_every_input(spark, cluster_like, small_folder, rough_folder, empty_folder):
    """Return a function that runs ``check(session, folder)`` concurrently on realistic, dirty and empty tables."""
    inputs = {
        "realistic": (spark, small_folder),
        "rough": (cluster_like, rough_folder),
        "empty": (spark.newSession(), empty_folder),
    }

    def run_check(check: Callable[[SparkSession, str], None]) -> None:
        with ThreadPoolExecutor() as pool:
            futures = {name: pool.submit(check, *args) for name, args in inputs.items()}
        for name, future in futures.items():
            if error := future.exception():
                error.add_note(f"on the {name} tables")
                raise error

    return run_check

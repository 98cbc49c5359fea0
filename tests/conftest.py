"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.setup import set_up
from tallyhouse.session import build_session
from tests.awkward import make_edge_case_tables
from tests.job_site import JobEnvironment
from tests.support import (
    DICTIONARIES,
    make_tables,
    make_pending_batch,
    write_export_folder,
)

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            # Use a time zone with daylight saving to expose unintended timestamp conversions.
            "spark.sql.session.timeZone": "Europe/Warsaw",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the generated tables, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def first_import(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> JobEnvironment:
    env = JobEnvironment(spark, tmp_path_factory.mktemp("site"))
    set_up(spark, env.warehouse_path, make_tables(spark, **DICTIONARIES))
    env.deliver(
        make_pending_batch(10, [100, -30]), make_pending_batch(11, [7], period="202402")
    )
    assert env.run_import() == {10: "loaded", 11: "loaded"}
    return env


@pytest.fixture
def site(
    spark: SparkSession, first_import: JobEnvironment, tmp_path: Path
) -> JobEnvironment:
    """Set up an empty inbox and a warehouse with E1's March (batch 10) and February (batch 11)."""
    env = JobEnvironment(spark, tmp_path)
    shutil.copytree(first_import.warehouse_path, env.warehouse_path)
    return env

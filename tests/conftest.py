from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sectorwatch import build_session
from tests.network import write_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        # The tests run many short jobs, for which the JVM's optimizing compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Some tests read stage metrics, and Spark retains only 1,000 jobs and stages by default.
        "spark.ui.retainedJobs": "100000",
        "spark.ui.retainedStages": "100000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to sample tables with enough sectors to evaluate estimates and trained models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables plus a small network of edge cases, and return their directory."""
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_archive import generate_edge_case_tables
from tests.builders import write_tables

# Many short jobs on tiny tables run fastest with C1-only JIT compilation and a small heap.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with neither the recommended settings nor UTC, since the library must not rely on them."""
    temp_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
    }
    session = SparkSession.builder.master("local[*]").config(map=config).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset that is as dirty and skewed as the schemas allow, and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session that is deliberately not in UTC, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(sample_data, tmp_path_factory) -> str:
    """Write the smallest sample tables plus synthetic edge cases with dense traffic and dirty data."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"),
        sample_data / "sf0.001",
        **made_up.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))

import os
import time
from pathlib import Path

import pytest

from adwinnow.session import get_or_create_session
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables

# Short queries finish before the optimizing JIT compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="folder of sample tables in TEST_DATA_DIR"
    )
    parser.addoption(
        "--odd-seed", default=1, type=int, help="seed of the generated odd tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts collected timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture
def tables(tmp_path_factory):
    """Factory that writes input tables, leaving omitted ones empty, and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def odd_dir(request, tmp_path_factory) -> str:
    rows_by_table = generate_edge_case_tables(request.config.getoption("--odd-seed"))
    return write_tables(tmp_path_factory.mktemp("odd"), **rows_by_table)

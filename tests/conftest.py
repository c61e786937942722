import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import SparkSession

from parkpulse import configure
from parkpulse.schemas import LANDED_LINES


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("parkpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parkpulse-test-"))
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


_PARTS = re.compile(r"year=([^/]*)/month=([^/]*)/day=([^/]*)/hour=([^/]*)/minute=([^/]*)/")

BASE_LANDED = dt.datetime(2025, 3, 7, 4, 5, 30)


def landed_lines(spark, files):
    """Landing-log rows from [(file_path, [line, ...], landed_at or None), ...].

    Each line becomes a row; ``line_no`` is its position in the file and
    ``line_id`` counts across all files.
    """
    rows = []
    next_id = 1
    for path, lines, landed_at in files:
        parts = _PARTS.search(path).groups()
        for no, line in enumerate(lines):
            rows.append((next_id, path, *parts, no, landed_at or BASE_LANDED, line))
            next_id += 1
    return spark.createDataFrame(rows, LANDED_LINES)

import functools
import os
from pathlib import Path

import pytest

from tests.support import odd_rows
from tests.support.streams import run_with_stops
from tests.support.tables import write_table
from textmon.session import build_session
from textmon.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
            # The suite runs thousands of tiny jobs, so skip detailed plans and checksum files.
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a fractional-hour UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables for the scale factor set by TEST_SCALE."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    table_dir = tmp_path_factory.mktemp("odd")
    for table_name in SCHEMAS:
        write_table(table_dir, table_name, getattr(odd_rows, table_name)())
    return str(table_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(table_dir, table_name, [])
    return str(table_dir)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def feed(spark, tmp_path, out):
    return functools.partial(run_with_stops, spark, tmp_path / "inbox", out)


@pytest.fixture
def many_slices(spark, monkeypatch):
    """Keep small shuffles spread over multiple partitions to simulate large inputs."""
    monkeypatch.setattr("textmon.operators.ordering.MIN_ROWS_PER_SLICE", 1)
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)

import os
from pathlib import Path

import pytest

from millspark.session import build_session
from tests.hostile_plant import write_edge_case_plant
from tests.rows import write_plant


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-Dderby.stream.error.file={spark_dir}/derby.log -XX:+UseParallelGC "
        "-XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "millspark-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST so that any dependence on the session time zone fails a test.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_plant(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tiny_plant(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def hostile_plant(tmp_path_factory):
    return write_edge_case_plant(tmp_path_factory.mktemp("hostile"), seed=7)


@pytest.fixture(scope="session")
def empty_plant(tmp_path_factory):
    return write_plant(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")

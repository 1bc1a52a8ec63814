from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sinks.folder_table import FolderTable
from tallyhouse.sinks.jdbc_table import Database, JdbcTable
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST, to expose any time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        # The JVM's optimizing JIT compiler is not worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
        ),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database(spark) -> Database:
    """Create an in-memory Derby database embedded in this JVM, with no server or open port."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(
        spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, connections=2
    )


@pytest.fixture
def folder_table(spark, tmp_path):
    """Return a factory that creates a new ``FolderTable`` for a given layout."""
    return lambda layout: FolderTable(spark, str(tmp_path / uuid.uuid4().hex), layout)


@pytest.fixture(params=["folder", "database"])
def keyed_table(request, folder_table, database):
    """Return a factory like ``folder_table``, parametrized over the keyed table backends."""
    if request.param == "folder":
        return folder_table
    return lambda layout: JdbcTable(database, f"t{uuid.uuid4().hex}", layout)

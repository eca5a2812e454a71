import os

import pytest

from arrears.session import build_session
from arrears.sources.tables import read_table
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture(scope="session")
def splits(spark, awkward_dir):
    return read_table(spark, awkward_dir, "feature_splits")


@pytest.fixture(scope="session")
def accounts(spark, awkward_dir):
    return read_table(spark, awkward_dir, "card_accounts")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")

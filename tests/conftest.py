import os

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("quarry")
    session = build_session(
        "quarry-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": str(base / "warehouse"),
            "spark.quarry.output.dir": str(base / "out"),
            "spark.driver.memory": "6g",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    """The scale-0.01 tables."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"

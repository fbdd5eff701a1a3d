import tempfile

import pytest

from basketlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "basketlens-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for files one test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")

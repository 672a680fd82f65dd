import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_dir(name: str) -> str:
    """A folder of the test tables under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1, or odd (a
    small copy with NULLs, repeated rows and repeated keys)."""
    return os.path.join(os.environ["TEST_DATA_DIR"].rstrip("/"), name)


@pytest.fixture(scope="session")
def spark():
    from wagegrid.session import build_session

    scratch = tempfile.mkdtemp(prefix="wagegrid-tests-")
    session = build_session("local[8]", "wagegrid-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # The session's own checkpoint folder is used when it names one; a scratch one otherwise.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")

import os
import tempfile

import pytest

from mentionlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd():
    return folder("odd")


@pytest.fixture(scope="session")
def small():
    return folder("sf0.01")

import os

import pytest

from obslayers.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "obslayers-tests", 8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)  # a local folder only when the session names none
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")

import os
import tempfile

import pytest

from tarmac.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tarmac-tests", cores=8, shuffle_partitions=8)
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
            "spark.checkpoint.dir", None):
        # Tests run locally: give the session its own shared folder when none is set.
        root = tempfile.mkdtemp(prefix="tarmac-test-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tarmac-scratch-")

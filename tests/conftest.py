import os
import tempfile

import pytest

from profitlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def test_data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_root):
    return os.path.join(test_data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(test_data_root):
    return os.path.join(test_data_root, "odd")

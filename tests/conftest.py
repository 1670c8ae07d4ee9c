import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from dimstack.session import local_session

    s = local_session(cores=4, shuffle_partitions=4)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dimstack-test-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_dir):
    return f"{data_dir}/sf0.01"

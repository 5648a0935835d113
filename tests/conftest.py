import os
import tempfile

import pytest

from rillet.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", app="rillet-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rillet-test-")

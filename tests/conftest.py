import os

import pytest

from tarmac.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tarmac-tests", cores="*", partitions=8)
    yield session


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

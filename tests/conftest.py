import os

import pytest

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="tillroll-tests", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    # Folder holding sf0.001, sf0.01, sf0.1 and odd.
    return os.environ["TEST_DATA_DIR"]

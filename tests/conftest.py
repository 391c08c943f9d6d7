import os
from pathlib import Path

import pytest

from casewatch.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores="*", shuffle_partitions=8)


@pytest.fixture(scope="session")
def tables_dir():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return str(data_root() / "odd")

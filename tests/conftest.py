import os
from pathlib import Path

import pytest

from walletscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="walletscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return str(data_root / "sf0.01")

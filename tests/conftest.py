import os
import tempfile
from pathlib import Path

import pytest

from adlytics.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run in local mode; the shared folder is a fresh temporary folder.
    session = build_session(app_name="adlytics-tests", master="local[*]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="adlytics-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")

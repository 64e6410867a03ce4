import os
import time
from pathlib import Path

import pytest

from tidemark.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = Path(base) / scale
    if not path.exists():
        pytest.skip(f"{path} does not exist")
    return str(path)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app_name="tidemark-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = Path(base) / "odd"
    if not path.exists():
        pytest.skip(f"{path} does not exist")
    return str(path)

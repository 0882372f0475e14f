import os
import tempfile

import pytest

from hourscope.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="hourscope-test-ckpt-")
    session = build_session("local[*]", 8, "hourscope-tests", {"spark.checkpoint.dir": ckpt})
    yield session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="hourscope-run-")

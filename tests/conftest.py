import os
import tempfile

import pytest

from tonerank.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tonerank-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tonerank-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="tonerank-test-")

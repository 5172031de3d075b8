import os
import tempfile

import pytest

from starloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests name their own shared folder; a deployment configures it.
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": ckpt,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    })
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")

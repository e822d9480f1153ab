import os
import tempfile

import pytest

from marketlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="marketlens-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 snapshots."""
    return os.environ["TEST_DATA_DIR"]

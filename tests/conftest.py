import os
import tempfile

import pytest

from fanpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="fanpulse-test-")
    session = build_session("local[4]", "fanpulse-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.sql.warehouse.dir": os.path.join(checkpoints, "wh")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="fanpulse-scratch-")

import os
import tempfile

import pytest

from tallyrisk.config import CHECKPOINT_CONF, STORE_CONF, local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyrisk-tests-")
    session = local_session(
        "tallyrisk-tests",
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            STORE_CONF: os.path.join(scratch, "store"),
            CHECKPOINT_CONF: os.path.join(scratch, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tallyrisk-case-")

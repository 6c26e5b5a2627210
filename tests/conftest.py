import os
import tempfile

import pytest

from peopleledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="peopleledger-test-")
    session = build_session(
        "local[4]",
        app_name="peopleledger-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoint},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session


@pytest.fixture(scope="session")
def data_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "odd")

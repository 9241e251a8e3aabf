import os
import tempfile

import pytest

from quotaflow.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "quotaflow-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="quotaflow-test-"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA_ROOT, "sf0.01")

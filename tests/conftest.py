import os
import tempfile

import pytest

from tidepool.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidepool-tests-")
    session = build_session("local[4]", "tidepool-tests", 8,
                            {"spark.checkpoint.dir": scratch,
                             "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest scale folder."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request, data_root):
    """Each query is checked on the smallest scale and on the odd tables."""
    return os.path.join(data_root, request.param)

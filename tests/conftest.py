import os
import tempfile

import pytest

from skora.session import build_session


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "8g",
                                   "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skora-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root01():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return data_root("odd")

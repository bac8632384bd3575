import os
import tempfile

import pytest

from ledgerspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def warehouse(spark):
    from ledgerspark.plans.warehouse import Warehouse
    return Warehouse.for_run(spark, "test")

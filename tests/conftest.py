import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assayhouse.session import build_session
from tests.support import CLUSTER_LIKE_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Test packages that import this fixture share one SparkContext, so they must use the same directory.
    session_dir = tmp_path_factory.getbasetemp() / "session"
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler: its overhead does not pay off for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(session_dir / "shared"),
        "spark.sql.warehouse.dir": str(session_dir / "catalog"),
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield

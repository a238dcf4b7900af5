import os
from contextlib import chdir

import pytest

from shelfcast.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    conf["spark.driver.extraJavaOptions"] = (
        "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    )
    # Start Spark in a temporary directory so that workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("shelfcast-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_tables):
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_tables):
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)

"""Shared Spark session and dataset fixtures."""

import pytest

from adresar import session
from tests.made_up import RandomRegisterGenerator, make_small_register, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_session = session.start(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=256m",
        }
    )
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("unruly"), RandomRegisterGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def tidy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tidy"), make_small_register())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})

import os
from pathlib import Path

import pytest

from termloom.session import get_spark
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Fail any test that triggers an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = get_spark("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """A session configured to use the large-scale query plans on small inputs."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, str(value))
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())

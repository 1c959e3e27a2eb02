import pytest

from termloom import settings
from termloom.llm.blocks import BLOCK_BYTES, CROWDED_KEY


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """A session configured so that a small corpus produces many blocks, hot keys and shard overflow."""
    session = spark.newSession()
    options = {
        BLOCK_BYTES.key: 6000,
        CROWDED_KEY.key: 6,
        settings.BROADCAST_BYTES.key: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    for key, value in options.items():
        session.conf.set(key, str(value))
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)

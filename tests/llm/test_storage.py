from functools import partial

import pytest

from termloom.llm.storage import save
from termloom.session import run_concurrently

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_and_failed_writes_preserve_session_conf(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    sizes = [10**power for power in range(7)]
    saved_dfs = run_concurrently(
        session, [partial(save, session.range(size).repartition(2)) for size in sizes]
    )
    assert [df.count() for df in saved_dfs] == sizes
    with pytest.raises(Exception, match="unwritable"):
        save(session.range(1).selectExpr("string(raise_error('unwritable')) AS text"))
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"

import pytest

from lakeweir.operators.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING


@pytest.fixture(scope="session")
def partitioned(spark):
    """A session that exercises large-scale code paths on small data: multiple tasks, hot keys and no broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_ROWS_SETTING, "24")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    return session

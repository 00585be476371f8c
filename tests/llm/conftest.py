import pytest

from orderloom.session import temporary_setting


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle, as they would at scale."""
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield

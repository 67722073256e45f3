import pytest

from tests.llm.support import RandomTextGenerator
from tests.support import LARGE_DATA_CONF, settings

LARGE_DATA_NO_BROADCAST_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def draw():
    return RandomTextGenerator(7)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and partition small tables as if they were large."""
    with settings(spark, LARGE_DATA_NO_BROADCAST_CONF):
        yield

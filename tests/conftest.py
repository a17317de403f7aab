import os

import pytest

from tests.awkward import make_edge_case_tables
from tests.builders import write_feeds
from touchline.session import get_session
from touchline.sources import scratch
from touchline.sources.raw_zone import RawZone
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with a large UTC offset and daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_feeds():
    """Return the path to a sample feed directory with about 80 matches."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_feeds(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_feeds(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def raw_zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def own_scratch(spark, monkeypatch):
    """Use an isolated scratch subdirectory so concurrent sessions don't affect tests that count materialized steps."""
    scratch_dir = scratch.new_scratch_path(spark, "test")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test shuffles keep multiple partitions, as a large table would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)

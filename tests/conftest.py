import pytest

from forecourt.operators.skew import HOT_KEY_SETTING
from forecourt.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import get_data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that exercises skew handling and shuffle joins, in a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

import os
from pathlib import Path

import pytest

from tagtide.operators.joins import BROADCAST_ROWS_SETTING
from tagtide.session import build_session, session_defaults, get_shuffle_partitions
from tests.odd_feed import EdgeCaseFeed
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with a half-hour offset and DST to expose any computation not done in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tagtide-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with session_defaults(
        spark,
        {BROADCAST_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def many_partitions(spark):
    """Force 40 shuffle partitions, even for small inputs, with adaptive coalescing disabled."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseFeed().tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), lexicon=[])


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")

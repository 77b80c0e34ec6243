import os

import pytest

from fungo.session import build_session

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--full-size",
        action="store_true",
        help="also run the model studies at their real settings",
    )


def pytest_runtest_setup(item):
    if item.get_closest_marker("full_size") and not item.config.getoption(
        "--full-size", default=False
    ):
        pytest.skip("takes minutes; pass --full-size")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Use a fresh shared folder so that models saved by earlier runs are not picked up.
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.python.unix.domain.socket.enabled": "true",
        # Disable the optimizing JIT compiler, whose overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_data_dir("sf0.01")


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)

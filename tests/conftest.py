import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from castgauge import build_session
from castgauge.session import register_pickle_by_value
from tests.builders import make_dirty_copy

register_pickle_by_value("tests")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(sample_data, tmp_path_factory) -> str:
    """Return the path to a copy of the sample tables with extra nulls, NaNs, infinities and duplicate rows."""
    return make_dirty_copy(sample_data / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def running_cases(spark):
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, running_cases):
    """Run a check with the test's parameters. The first call submits all of the test's selected cases to a thread pool.

    A job on small tables uses about one core, so running many cases concurrently is several times faster.
    """
    pool, futures = running_cases

    def run_check(check):
        if request.node.nodeid not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {
                    case.nodeid: pool.submit(check, **case.callspec.params)
                    for case in cases
                }
            )
        futures[request.node.nodeid].result()

    return run_check


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path to an output directory that doesn't exist yet."""
    return str(tmp_path / "out")

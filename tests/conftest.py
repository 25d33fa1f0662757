import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from isohyet.session import local_session_builder
from isohyet.sources.lake import Lake
from tests import awkward_tables
from tests.support import write_tables

FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        local_session_builder("isohyet-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch_dir}")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "4")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to input directories: the provided datasets, edge-case tables and empty tables."""
    provided_dirs = {
        path.name: str(path) for path in Path(os.environ["TEST_DATA_DIR"]).iterdir()
    }
    return provided_dirs | {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module", autouse=True)
def start_side_by_side(request, spark, data_dirs, tmp_path_factory):
    """Run the module's ``side_by_side`` tests in a thread pool, since scheduling latency dominates small Spark jobs.

    These tests may only take their parametrized arguments, ``spark``, ``data_dirs``, ``tmp_path`` and ``lake``, and
    must not modify the session config.
    """
    pool = ThreadPoolExecutor(6)
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker("side_by_side"):
            test_dir = tmp_path_factory.mktemp("test")
            lake = Lake(spark, str(test_dir / "lake"))
            available_args = {
                "spark": spark,
                "data_dirs": data_dirs,
                "tmp_path": test_dir,
                "lake": lake,
            }
            available_args |= item.callspec.params if hasattr(item, "callspec") else {}
            kwargs = {
                name: available_args[name]
                for name in inspect.signature(item.function).parameters
            }
            item.stash[FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for a test already submitted to the thread pool instead of calling it again."""
    if FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[FUTURE_KEY].result()
    return True

from __future__ import annotations

import os
from concurrent.futures import wait
from pathlib import Path

import pytest

from starmart.plans.loads.full import full_load
from starmart.runtime.session import build_session, configured
from starmart.sources.warehouse import Warehouse
from tests.support.exports import write_csv_exports, write_exports
from tests.support.spark import LARGE_DATA_SETTINGS, copy_warehouse
from tests.support.threads import THREAD_UNSAFE_FIXTURES, start_tests_in_threads
from tests.support.tidy_shop import CLEAN_SHOP_DATA


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the generated exports for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_exports(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large_exports(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tidy_exports(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("tidy"), CLEAN_SHOP_DATA)


@pytest.fixture(scope="session")
def tidy_csv(tmp_path_factory) -> str:
    return write_csv_exports(tmp_path_factory.mktemp("tidy_csv"), CLEAN_SHOP_DATA)


@pytest.fixture(scope="session")
def loaded(spark, tidy_csv, tmp_path_factory) -> Warehouse:
    """Return a shared warehouse after a full load of the clean shop data. Tests must not modify it."""
    warehouse = Warehouse.at(spark, tmp_path_factory.mktemp("loaded"))
    full_load(spark, tidy_csv, warehouse.location)
    return warehouse


@pytest.fixture
def warehouse(loaded, tmp_path) -> Warehouse:
    """Return a copy of the loaded warehouse that a test may modify."""
    return copy_warehouse(loaded, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory):
    """Run a module's tests in threads, since running small Spark jobs sequentially leaves most cores idle."""
    yield from start_tests_in_threads(request, tmp_path_factory)


@pytest.fixture(autouse=True)
def wait_if_exclusive(request):
    if "side_by_side" in request.fixturenames and THREAD_UNSAFE_FIXTURES.intersection(
        request.fixturenames
    ):
        wait(request.getfixturevalue("side_by_side").values())


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the outcome of a test that ``side_by_side`` has started, instead of running it again."""
    if future := pyfuncitem.funcargs.get("side_by_side", {}).get(pyfuncitem):
        future.result()
        return True
    return None

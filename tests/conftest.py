from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from taktline.session import build_local_session
from taktline.sinks.table import Table
from taktline.sinks.warehouse import Warehouse
from tests.plants import Plant, build_edge_case_plant, build_example_day


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    path_conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    # Retain enough history to look up a finished job's stage metrics while other tests are running.
    retention_conf = dict.fromkeys(
        ("spark.ui.retainedJobs", "spark.ui.retainedStages"), "8000"
    )
    session = build_local_session(8, path_conf | retention_conf)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.system.home", str(temp_dir))
    yield session
    _pool.shutdown(cancel_futures=True)
    session.stop()


class _InputFolders(dict):
    """Input folders by dataset name. Requesting a sample skips the test if TEST_DATA_DIR is unset."""

    SAMPLES = {"small": "sf0.001", "medium": "sf0.01"}

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("set TEST_DATA_DIR to the folder that holds the sample inputs")
        return os.path.join(os.environ["TEST_DATA_DIR"], self.SAMPLES[name])


@pytest.fixture(scope="session")
def data(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the input folders, keyed by dataset name."""
    return _InputFolders(
        worked=build_example_day().write(tmp_path_factory.mktemp("worked")),
        awkward=build_edge_case_plant(seed=1).write(tmp_path_factory.mktemp("awkward")),
        empty=Plant().write(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def failing_write() -> Iterator[Callable]:
    """Provide a context manager that injects a table write failure and asserts it is raised."""
    original_save, failing_tables = Table._save, {}

    def save_or_fail(table: Table, *args) -> None:
        for root, name in list(failing_tables.items()):
            if table.spec.name == name and table.path.startswith(root):
                raise OSError("made to fail")
        original_save(table, *args)

    @contextmanager
    def expect_failure(
        name: str, warehouse: Warehouse, error: type = OSError
    ) -> Iterator[None]:
        failing_tables[warehouse.root] = name
        with pytest.raises(error, match="made to fail"):
            yield
        del failing_tables[warehouse.root]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_save", save_or_fail)
        yield expect_failure


@pytest.fixture
def quiet_session() -> None:
    """Force serial execution of a test that compares exact job metrics."""


# On inputs this small, single-threaded planning dominates, so concurrent tests save many minutes.
# Tests run concurrently if, apart from parallel-safe fixtures, they use only the same shared ones.
_PARALLEL_SAFE_FIXTURES = {
    "spark",
    "data",
    "failing_write",
    "tmp_path",
    "tmp_path_factory",
    "request",
}
_SHARED_FIXTURES = {"everything_is_large", "warehouse", "three_days"}
_pool = ThreadPoolExecutor(6)
_futures: dict[str, Future] = {}


def _parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _group(item: pytest.Function) -> list[str] | None:
    """Return the test's concurrency group key, or None if it must run serially.

    The key is the module name followed by the test's shared fixtures, or empty if it uses none.
    """
    extra_fixtures = (
        set(item.fixturenames) - _PARALLEL_SAFE_FIXTURES - _parameters(item).keys()
    )
    if "spark" not in item.fixturenames or not extra_fixtures <= _SHARED_FIXTURES:
        return None
    return [item.module.__name__, *sorted(extra_fixtures)] if extra_fixtures else []


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda item: (_group(item) is None, _group(item) or []))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Submit a whole group to the thread pool on its first test; each test awaits its own result."""
    if (group := _group(pyfuncitem)) is None:
        return None
    if pyfuncitem.nodeid not in _futures:
        get_fixture = pyfuncitem.funcargs["request"].getfixturevalue
        fixture_names = (
            "spark",
            "data",
            "failing_write",
            "tmp_path_factory",
            *group[1:],
        )
        shared_fixtures = {name: get_fixture(name) for name in fixture_names}
        for item in pyfuncitem.session.items:
            if _group(item) == group:
                available_args = {**shared_fixtures, **_parameters(item)}
                available_args["tmp_path"] = shared_fixtures["tmp_path_factory"].mktemp(
                    "case"
                )
                kwargs = {
                    name: available_args[name]
                    for name in inspect.signature(item.function).parameters
                }
                _futures[item.nodeid] = _pool.submit(item.function, **kwargs)
    _futures[pyfuncitem.nodeid].result()
    return True

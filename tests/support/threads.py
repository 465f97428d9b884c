"""Run tests concurrently in a thread pool before pytest reports their results."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support.spark import copy_warehouse

# These fixtures mutate process or session state, so tests that use them must run serially.
THREAD_UNSAFE_FIXTURES = {"as_if_large", "capsys", "monkeypatch", "recwarn"}


def start_tests_in_threads(
    request, tmp_path_factory
) -> Iterator[dict[pytest.Item, Future]]:
    """Start the thread-safe tests in the requesting fixture's scope, each with its own ``tmp_path`` and ``warehouse``."""

    def resolve_argument(test, name: str):
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name == "warehouse":
            return copy_warehouse(
                request.getfixturevalue("loaded"),
                tmp_path_factory.mktemp("test") / "warehouse",
            )
        return request.getfixturevalue(name)

    pool = ThreadPoolExecutor(max_workers=8)
    yield {
        test: pool.submit(
            test.obj,
            *(
                resolve_argument(test, name)
                for name in inspect.signature(test.obj).parameters
            ),
        )
        for test in request.session.items
        if request.node in test.listchain()
        and THREAD_UNSAFE_FIXTURES.isdisjoint(test.fixturenames)
    }
    pool.shutdown(cancel_futures=True)

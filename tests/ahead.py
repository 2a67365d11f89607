"""Run slow test cases concurrently, since each uses only one core on small data."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

OUTCOME_KEY = pytest.StashKey[Future]()


def run_cases_in_background(
    request: pytest.FixtureRequest, test_func: Callable, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` for each selected case of ``test_func``; yield a blocking result getter."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    ]
    pool = ThreadPoolExecutor(6)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def run_module(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> None:
    """Run a module's selected tests concurrently to completion, stashing futures at ``OUTCOME_KEY``.

    The tests may use only shared fixtures, ``tmp_path`` and ``output``. Tests that use
    ``monkeypatch`` are left to run serially.
    """
    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if item.module is request.module and "monkeypatch" not in item.fixturenames:
                tmp_dir = tmp_path_factory.mktemp("ahead")
                overrides = {"tmp_path": tmp_dir, "output": str(tmp_dir / "output")}
                overrides |= item.callspec.params if hasattr(item, "callspec") else {}
                kwargs = {
                    name: (
                        overrides[name]
                        if name in overrides
                        else request.getfixturevalue(name)
                    )
                    for name in inspect.signature(item.function).parameters
                }
                item.stash[OUTCOME_KEY] = pool.submit(item.function, **kwargs)

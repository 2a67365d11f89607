"""Registry of the built-in queries and their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from tallywick import plans


def _discover_queries() -> Iterator[tuple[str, Callable, str | None]]:
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for module_name in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        module = importlib.import_module(f"{plans.__name__}.{module_name}")
        sql_module = importlib.import_module(f"{module.__name__}_sql")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                yield name, query, getattr(sql_module, name.upper(), None)


QUERIES = {name: query for name, query, _ in _discover_queries()}
REFERENCE_SQL = {name: sql for name, _, sql in _discover_queries() if sql is not None}

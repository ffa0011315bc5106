"""Discovery of named warehouse queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a warehouse path."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
        if module_info.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

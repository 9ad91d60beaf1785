"""Registry mapping query names to functions."""

import inspect
from collections.abc import Callable
from types import ModuleType

from barwright.queries import analytics, bronze, gold, landing, silver


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_public_functions(landing, bronze, silver, gold, analytics)

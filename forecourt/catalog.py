"""Job discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``forecourt.plans`` modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }

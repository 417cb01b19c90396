"""Serialization of the Python functions used in tasks, for executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module's functions and classes to be pickled by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Make this package's task functions run on executors where it is not installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value so they ship with the tasks using them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Serialization of the few Python helpers that run on the executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need ``flatlake`` installed.

    Functions called from tasks may then use the standard library, NumPy and Arrow, but no other
    module in this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

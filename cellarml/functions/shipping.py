"""Make library functions run in Python workers that cannot import the library.

Functions handed to ``applyInPandas`` are pickled by reference by default,
which needs the package installed on every executor. Registering their
module for pickling by value ships the code with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Spark jobs that turn a live-birth registry's archives into a warehouse, indicators and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that the few helpers used in tasks are serialized with them.
# Executors need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

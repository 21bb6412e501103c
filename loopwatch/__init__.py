"""Anomaly scoring for industrial control loops, on Spark."""

import sys

from pyspark import cloudpickle

from loopwatch.config import Settings

# Pickle task functions by value, so executors need NumPy and PyArrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]

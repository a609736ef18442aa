"""Wakeline: a Spark library to ingest daily AIS archives into a data lake and analyse tracks."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few batch functions that run in Python workers are serialized with their
# tasks. Executors need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Ingestion, standardization and data quality for a card-banking data lake, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

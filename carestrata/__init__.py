"""A clinical data warehouse and guideline assistant for hormone therapy care, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

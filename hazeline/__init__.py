"""Weather and air-quality analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side functions by value, so executors need NumPy, pandas and
# PyArrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Market time-series analytics on Spark: cleaning, indicators, forecasts and live signals."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run in Python workers by value, so executors need
# NumPy, pandas and PyArrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

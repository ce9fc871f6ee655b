"""Next-hour temperature forecasting for a fleet of weather stations, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run in Python workers, so executors need NumPy,
# pandas and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Market intelligence on Spark: joins trades, news and macro series into one row per symbol and minute."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run in Spark tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

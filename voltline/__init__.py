"""voltline: intraday power-market analytics on Spark.

Reduces revised day-ahead price and grid-load series to their latest values,
rolls them up by hour and corrects forecasts for recent error; computes
volume-window VWAPs, exponential moving averages and weighted prices over the
trade tape; finds the first momentum signal of each delivery hour, in batch or
with Structured Streaming; and loads the results into star-schema fact tables,
writing only what changed.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so pandas-backed steps run
# even where the package is not installed on the executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

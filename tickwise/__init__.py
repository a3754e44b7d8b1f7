"""tickwise: market-tick analytics on Apache Spark.

Raw quote polls and a tick topic become typed tick tables; per-symbol technical
indicators (RSI, Bollinger Bands, EMA, MACD) are computed over stored history and
live streams; ticks are scored with per-symbol forecasting models; summary and
chart tables feed a dashboard.  Every operator is a lazy DataFrame -> DataFrame
function, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python that runs on executors (EMA scans, stream state, model scoring,
# transports) is shipped with each task by value, so executors need not have
# this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

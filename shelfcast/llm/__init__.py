"""Text corpus preparation for language model training. No other shelfcast module depends on this."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need shelfcast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

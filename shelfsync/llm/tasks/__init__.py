"""Vectorized functions that run inside Spark tasks, on one size-bounded block of data at a time.

They are pickled by value with each task, so executors do not need this package installed. For that
reason, their only project imports are other task helpers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

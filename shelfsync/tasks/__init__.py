"""Lightweight Python helpers that run inside Spark tasks.

They are pickled by value with each task, so this package need not be installed on executors. For
that reason they must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

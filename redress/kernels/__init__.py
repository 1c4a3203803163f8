"""Vectorized kernels that tasks apply to one Arrow batch at a time."""

import sys

from pyspark import cloudpickle

# Pickle this code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

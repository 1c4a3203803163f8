"""Corpus preparation for language-model training: clean, deduplicate, mix, pack and shard.

The subpackage is optional, and nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

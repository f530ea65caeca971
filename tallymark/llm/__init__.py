"""Training data preparation: filtering, deduplication, search, mixing, encoding and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Restaurant review analytics on Spark: recommendations, sentiment and association rules."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy and Arrow kernels are serialized with their tasks and executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

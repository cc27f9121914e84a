"""Text classification, drift detection and service monitoring on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few helpers that run in Python workers with their tasks, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

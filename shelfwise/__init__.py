"""Apache Spark jobs for an article service: search, traffic analytics, graph processing and machine learning."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Imbalanced binary classification on large tables with Spark, from raw CSV to a model card."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for language model training.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
corpus tables with the parameters used in production.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

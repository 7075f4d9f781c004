"""Preparing text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage that run in Python workers are shipped by value,
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

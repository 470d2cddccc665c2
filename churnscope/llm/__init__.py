"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions by value: executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

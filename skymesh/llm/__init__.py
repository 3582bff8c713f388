"""Operators that prepare text corpora for language-model training, and their queries."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs that use them, so that
# executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

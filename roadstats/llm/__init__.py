"""Operators for building language-model training data from a corpus of documents."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

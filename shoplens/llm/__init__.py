"""Operators that turn raw text into language-model training data.

Every operator takes and returns DataFrames.  Functions that run in Python
workers are shipped by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

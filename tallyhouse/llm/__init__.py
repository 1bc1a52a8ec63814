"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, each operator reads the ``text`` column, treats null text as empty,
returns the same result for duplicate rows, and overwrites input columns that share a name with its
outputs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need numpy and Arrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

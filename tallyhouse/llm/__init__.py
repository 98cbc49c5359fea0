"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames, reads only its documented columns and ignores all others, regardless
of their names. Null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for training language models.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow but not millrace installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

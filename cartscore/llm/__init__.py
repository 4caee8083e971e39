"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so it needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

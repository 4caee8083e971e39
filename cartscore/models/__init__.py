"""The propensity network, its distributed training and the linear baseline."""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so it needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

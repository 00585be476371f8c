"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Each module contains one operator or a shared helper; `queries` applies them to the input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

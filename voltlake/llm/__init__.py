"""Operators that prepare text for training language models.

Unless documented otherwise, operators treat null text as empty, never truncate input text, produce
a result for each duplicate row, and return an empty table for empty input. An added column
overwrites any input column of the same name; unrelated input columns do not affect the result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

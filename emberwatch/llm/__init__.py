"""Text corpus preparation for language model training.

Operators take a DataFrame with an integer id column and a text column. All other columns pass
through unchanged, unless an output column of the same name overwrites them. Operators may scan
their input more than once, so it must be deterministic, as any materialized table is.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

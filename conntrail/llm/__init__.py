"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks carry this package's functions, so executors need no copy of it.
register_pickle_by_value(sys.modules[__name__])

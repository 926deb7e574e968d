"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions that tasks run travel with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text corpora for language-model training.

Each module holds one operator (a function from DataFrames to a DataFrame) and the job that
applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the library has to be installed only
# where jobs are started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

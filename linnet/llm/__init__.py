"""Preparing text and embeddings for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that works on
whole tables, keeps no per-document state on the driver and needs only the columns it
names, so other columns of its input may be called anything.  ``queries`` applies the
operators to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Ship the code of this package with each task, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

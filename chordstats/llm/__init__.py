"""Preparing text corpora for language models: deduplication, filtering, formatting, packing.

Every module holds one operator that takes and returns DataFrames, and a job of
``(spark, data_dir)`` that runs it over a whole table of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

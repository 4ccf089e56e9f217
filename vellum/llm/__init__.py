"""Preparing text corpora for language-model training: filtering, deduplication, mixing and sharding.

Each module holds one operation over a table of documents; ``jobs`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

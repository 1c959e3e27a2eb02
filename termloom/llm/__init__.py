"""Operators that prepare text for language model training: filtering, deduplication, tokenization and packing.

They take a DataFrame with ``doc_id`` (an integer) and ``text``. Spark handles partitioning and shuffling; within a
task, numpy and Arrow process text in bounded batches. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

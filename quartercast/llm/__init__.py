"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Spark handles partitioning and shuffling; within each task, NumPy and Arrow process one bounded
batch at a time. No other part of the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

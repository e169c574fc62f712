"""Text corpus preparation for language model training: filtering, deduplication, classification, mixing and sharding.

A documents table has an integer ``doc_id`` and a ``text`` column. Both may contain duplicates and nulls; rows that
match on both are treated as the same document. Operators isolate their temporary columns from the caller's, so other
columns may have any name. An input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each job and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

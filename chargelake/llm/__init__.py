"""Text corpus preprocessing for language model training: filtering, scanning, deduplication, counting and packing.

The operators take DataFrames with ``doc_id`` and ``text`` columns. They select only the columns they need, so
extra columns cannot cause name collisions. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take and return DataFrames; ``jobs`` applies them to a data directory. Documents have the
columns ``doc_id`` (an integer) and ``text``. An operator that adds columns overwrites any input
column of the same name and passes all others through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators read only the columns they explicitly reference, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, both of which
may contain nulls or duplicates. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

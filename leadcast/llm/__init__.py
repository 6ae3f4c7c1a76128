"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

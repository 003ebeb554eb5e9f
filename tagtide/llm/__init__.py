"""Preparing training data for language models: archiving, filtering, deduplicating, mixing and packing a corpus."""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

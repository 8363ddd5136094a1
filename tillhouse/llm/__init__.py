"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and output formats."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its task code ships with each job and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

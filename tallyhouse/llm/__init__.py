"""Prepare text corpora for language-model training: filter, deduplicate, sanitise and mix.

Operators take a DataFrame of documents and the names of their input columns. All other columns
pass through unchanged, unless overwritten by an output column of the same name. Empty input
produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

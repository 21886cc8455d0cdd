"""Operators that prepare text, web pages and embeddings for training language models.

All operators process texts of any length without truncation and return an empty result for empty input.
Extra columns may have any name: they are either ignored or passed through, and an output column overwrites
an input column of the same name. Each operator documents how it handles nulls, ties and duplicates.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

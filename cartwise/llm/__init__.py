"""Preparing text for language-model training: filters, deduplication, mixing, tokens.

Each module holds one operator as DataFrame-to-DataFrame functions;
``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

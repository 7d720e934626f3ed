"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator. ``queries`` applies them to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel there with their code, so the
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

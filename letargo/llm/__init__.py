"""Operators for preparing language-model training text on Spark.

Each module holds one operator with its own interface; ``queries`` applies
them with production settings to whole tables. Functions that run inside tasks
are shipped by value, so executors need only the third-party packages, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or of vectors);
``jobs`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.

The functions that run inside Spark tasks travel by value, so executors need
the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise, an
operator preserves all input rows and columns, and a result column replaces an input column of the
same name. Text offsets are zero-based code point indices, and end offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

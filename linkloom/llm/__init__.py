"""Operators that turn raw documents into training data for language models.

A documents table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null
text is treated as an empty string, text is never truncated, rows with null or duplicate ids still
produce a result, other columns are ignored, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

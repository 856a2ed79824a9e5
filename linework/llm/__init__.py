"""Operators that turn a corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Other columns pass
through regardless of name, unless an operator adds a column of the same name. A word is a
maximal run of characters other than space, tab, LF, vertical tab, form feed and CR.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

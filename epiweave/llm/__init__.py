"""Operators that prepare a text corpus for training language models.

Document operators read the ``doc_id`` and ``text`` columns. They preserve all other columns, except that an
output column overwrites an input column of the same name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

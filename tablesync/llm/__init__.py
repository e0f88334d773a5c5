"""Operators that prepare a text corpus for language model training.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``. ``queries`` applies each
of them, with production parameters, to a stored corpus.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Null text is treated as an empty string throughout.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preprocessing for language model training: deduplication, filtering, mixing and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. It reads only
its documented columns, so extra columns may have any name. Reporting operators return a fixed set
of columns, while operators that filter or rewrite return exactly the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

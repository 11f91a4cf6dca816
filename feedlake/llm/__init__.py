"""Corpus preparation for LLM training: filtering, deduplication, tokenization and search.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns it
needs, so extra input columns never collide with its internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with at least ``doc_id`` and ``text``, and follows these rules:

- Null text is treated as empty. A null ``doc_id`` is a valid id, but has no labels.
- Texts are processed in full. A task needs memory for a few megabytes of text or its longest text.
- Operators that *add columns* preserve all rows, including duplicates, and all other columns. An
  existing column with the same name as an output column is overwritten.
- All other operators read only ``doc_id`` and ``text``. Rows matching on both are one document.
- Empty input produces an empty DataFrame with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

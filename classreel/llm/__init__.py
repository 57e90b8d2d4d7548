"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and handles edge cases the same way:

- Null text is treated as empty. Text is never truncated, so each document must fit in a single task's memory.
- ``doc_id`` may be null or duplicated. Rows are identified by id and text together, and null ids sort last in ties.
- Empty input produces an empty result with the usual schema.
- Extra columns never collide with internal ones, whatever their names. Reports omit them, and functions that
  filter or rewrite documents pass them through unchanged.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training: filtering, deduplication, sanitisation and tokenisation.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- null or duplicate ``doc_id`` values are passed through, and empty input produces empty output;
- other columns are never read, so their names cannot collide. Reports drop them and filters preserve them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. Unless
documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A *word* is a run of characters other than ASCII whitespace (space, tab through carriage return).
- Each input row produces one output row, so duplicates are preserved and get identical results.
  Empty input produces empty output.
- Other columns pass through, except that an output column replaces one of the same name.

Operators that compare documents scan their input more than once, so it must not change between
scans.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

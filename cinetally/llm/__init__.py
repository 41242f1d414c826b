"""Operators that prepare a text corpus for training language models.

All operators read the ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Text is never truncated.
- A null or duplicate ``doc_id`` is preserved. A "per document" result has one row for each
  input row, and duplicate rows get identical results.
- Other columns are ignored regardless of name, and filters pass them through unchanged.
- An empty table produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. A module that a task
# references by name is serialized in full, so it must not import from the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language model training: filtering, deduplication, scoring, scanning and encoding.

All operators read documents from the `doc_id` and `text` columns and follow the same conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated, so a
  task's memory usage is proportional to its longest document.
- Null and duplicate `doc_id` values are passed through. Reports have one row per input row.
- Reports contain only `doc_id` and their own columns, avoiding name collisions with other input columns. Operators
  that return documents preserve all input columns, whatever their names, unless documented as replacing one.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

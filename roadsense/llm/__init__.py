"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as empty, and long texts are never truncated.
- A null ``doc_id`` is treated as a regular id, and each input row produces one output row, including duplicates.
- Extra input columns never affect the result, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

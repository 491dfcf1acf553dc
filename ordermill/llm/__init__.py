"""Prepare text for training language models: filter, deduplicate, score, tokenize and pack it.

Nothing else in the library depends on this package. Its operators take documents with `doc_id` and
`text` columns. Both may contain nulls or duplicates, and extra columns never cause conflicts.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

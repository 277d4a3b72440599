"""Operators that prepare text, web pages, embeddings and conversations for training language models.

All operators follow the same conventions. Rows with a null id are ignored, and rows that share an id
are deduplicated by keeping the maximum content value. Null text is treated as an empty string. Extra
input columns are never read, so they cannot collide with an operator's own columns. Empty input
produces an empty result with the usual schema.

The array code in these modules is pickled by value, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

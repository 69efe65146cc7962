"""Operators for preparing LLM training data: filtering, deduplication, scoring and formatting.

Executor-side code is pickled by value, so executors need NumPy, PyArrow, xxhash and tiktoken,
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

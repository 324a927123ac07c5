"""Operators for preparing LLM training corpora: filtering, scanning, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. It is pickled by value and shipped with each task, so executors
need NumPy, pandas, PyArrow, xxhash and tokenizers installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

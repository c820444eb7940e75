"""LLM training data preparation: cleaning, deduplication, search and encoding.

Nothing else in the library imports this subpackage. See its `README.md` for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

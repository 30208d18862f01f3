"""Text corpus preparation for LLM training: filtering, deduplication, search and tokenization.

Nothing else in the library imports this package. Its UDFs are pickled by value, so executors need
dependencies such as numpy and pyarrow, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

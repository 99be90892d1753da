"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns and
handle edge cases consistently: null text is treated as empty, a null ID is treated like any other
ID, duplicate rows are separate documents, extra columns are ignored or passed through unchanged,
and empty input gives an empty result. Long texts are never truncated: task time and memory grow
linearly with text size, with memory at most a few tens of times that size. ``jobs`` applies the
operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

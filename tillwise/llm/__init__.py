"""Text preparation for language-model training: scoring, filtering, deduplication, redaction and tokenization.

Operators take a DataFrame with a ``text`` column (or ``url`` and ``html``). Unless documented
otherwise, they preserve all input rows and columns and add their output columns, replacing any with
the same name. Null text is treated as empty, and duplicate rows get identical results.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

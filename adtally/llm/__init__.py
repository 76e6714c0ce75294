"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Those that return their input rows
preserve all other columns, but overwrite any column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

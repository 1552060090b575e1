"""Text corpus preparation for language-model training: filtering, deduplication, archiving and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Each docstring describes how
nulls and duplicate rows are handled. Other columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Statistical models of quizzes, students and demand.

Per-student and per-quiz parameters stay in DataFrames throughout.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

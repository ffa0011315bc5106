"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations, and ``queries`` applies them to a directory
of corpus tables. Operators that add columns preserve all input rows and columns, except that an
input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

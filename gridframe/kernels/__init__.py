"""Python kernels that run inside Spark tasks on one file, tile or model at a time.

These modules import nothing from the rest of the package and are pickled by value with the tasks that use them,
so executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

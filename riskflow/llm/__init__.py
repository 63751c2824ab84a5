"""Text corpus preprocessing for LLMs. Nothing else in riskflow depends on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party libraries, not riskflow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

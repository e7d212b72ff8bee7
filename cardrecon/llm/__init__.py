"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only this package's dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

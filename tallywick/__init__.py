"""Product analytics on Spark for an app with a news feed and a messenger."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need NumPy, pandas
# and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

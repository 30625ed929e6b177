"""Settlement, sync, monitoring and data-science jobs for a rewards app, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Market time-series analytics on Spark: indicators, anomalies, trends, signals and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run in tasks are shipped with the job.
# Executors then need only NumPy, pandas and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

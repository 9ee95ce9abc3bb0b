"""Movie rating analytics and recommendations on Apache Spark.

``plans`` and ``streaming`` contain the jobs, ``operators`` the reusable DataFrame transformations,
``sources`` the readers and tables, ``functions`` the column expressions, and ``kernels`` the
NumPy routines that run inside tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

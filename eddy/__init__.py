"""eddy: keyed rolling aggregates, routing and text jobs for ordered event data on Spark.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``df.transform``. Batch operators are built from Spark SQL expressions and
windows; streaming jobs reuse the same expressions and keep per-key state in
Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (Arrow-batched folds, user
# functions, streaming state) are shipped by value, so executors do not need
# the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

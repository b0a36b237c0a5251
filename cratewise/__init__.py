"""cratewise: deterministic bin packing of large tables on Spark.

Rows of a table are items with an integer weight; the operators put them
into as few capacity-limited bins as possible (parts into crates, order
lines into parcels, documents into size-limited batches) and report on the
result.  Every operator takes and returns DataFrames.

The package registers itself for pickling by value so that the placement
functions reach Python workers even when the package is not installed on
the cluster.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

DEFAULT_SEED = 42

__all__ = ["DEFAULT_SEED"]

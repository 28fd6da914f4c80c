"""orchard: Spark jobs for a shop, advertising and web-log analytics estate."""

import sys

# Functions that run inside Python workers (pandas UDFs, grouped maps) are
# shipped by value, so executors need not have this package installed.
from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""rillet: event-stream analytics as composable Spark DataFrame jobs.

Every job is a plain ``DataFrame -> DataFrame`` function (or a function of a
session and a folder of input tables) so it runs the same on a laptop and on a
cluster, in batch over stored topic dumps or, where it matters, as a
Structured Streaming query.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions shipped to Python workers (pandas UDF bodies and the helpers they
# call) are pickled by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

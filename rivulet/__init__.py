"""rivulet: keyed batch analytics, data cleaning and stream analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst can push filters into scans, prune columns and
plan partial aggregation.  Jobs in :mod:`rivulet.plans` bind the operators to
named input tables and write their outputs under a shared folder.

The few functions that run in Python workers (keyed stream state, the mean
aggregate's merge step, key-value writers) are shipped with their code: the
package is registered to be pickled by value, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "sources", "sinks", "functions", "operators", "streaming", "plans"]

"""tidepool: batch and streaming data jobs for an auction, traffic-sensor and
messaging shop, written as plain PySpark DataFrame / Structured Streaming code.

Subpackages:

* ``functions`` - column expressions (tokenising, strict parsing, text formats, time buckets)
* ``sources`` / ``sinks`` - table, file, CSV, JDBC, Kafka and stream readers and writers
* ``operators`` - reusable DataFrame -> DataFrame building blocks (joins, aggregates,
  top-n, windows, prefix scans, user functions)
* ``streaming`` - Structured Streaming jobs with checkpoints and table sinks
* ``plans`` - the named jobs; each takes ``(spark, data_dir)`` and returns a DataFrame
"""

import sys

from pyspark import cloudpickle

# Functions defined in this package travel to the Python workers by value, so the
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

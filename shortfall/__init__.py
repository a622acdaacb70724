"""shortfall: order-picking shortage analytics on Spark.

A retail store reports picking tasks (*assemblies*) that could only be partly
picked, with their short lines (*products*).  This package ingests those
snapshots, keeps the two tables current, and reports what is missing by picker,
product, department and time.  It also cleans the web request log into page
visits and maintains the staff directory and its dimensions.

Layout:

* ``sources``   - declared schemas, table scans, JSON message parsing.
* ``functions`` - column expressions (shortage, local time, labels, URLs).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named jobs that read a table folder and return a result.
* ``streaming`` - Structured Streaming versions of the continuous flows.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Grouped pandas functions defined here run in Python workers that may not have
# this package installed; ship them (and what they reference) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

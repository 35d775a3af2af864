"""touchline: league results and sponsorship returns on Apache Spark.

The package lands raw workbook and CSV rows in an append-only lake of JSON
documents, curates the newest batch of each kind into typed tables, and
computes league tables and sponsorship returns from them.  Every operator is
a DataFrame -> DataFrame function; jobs that read or write storage take their
paths as arguments.
"""

__all__ = ["schemas", "session"]

import sys

from pyspark import cloudpickle

# Python functions that run in executors (Arrow UDFs, mapInArrow readers)
# are shipped with their code, so executors need not have this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""rillet: DataFrame operators for event tables and streams on Apache Spark.

The library is a set of plain functions from DataFrames to DataFrames.  Every
operator works on batch input and, where the operation makes sense on an
unbounded input, on a Structured Streaming DataFrame as well.  Planning,
execution and recovery are left to Spark.

Packages
--------
functions   column expressions: tokenizers, parsers, JSON, time formatting
operators   aggregates, ordered (running) operators, windows, lateness,
            changelogs, routing, deduplication, partitioning, user functions
sources     text files, spool folders, JDBC tables, partitioned logs
sinks       text folders, rolling files, keyed tables, JDBC, log topics
streaming   stream runners and restartable jobs
plans       the named jobs, one function per job taking (spark, base_dir)
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so that Arrow UDFs
# defined here run on executors without installing the package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"

"""chronosplit: race-timing analytics on Apache Spark.

The package turns raw timing data (checkpoint readings, athlete and
participation tables, athlete and timekeeper-issue JSON documents) into
segment times, data-quality reports, features and k-nearest-neighbour
imputations of missing segment times.  Every operator is a function from
DataFrames to a DataFrame; the jobs in :mod:`chronosplit.plans` and
:mod:`chronosplit.streaming` compose them and write lake tables.
"""

__version__ = "0.1.0"

"""Job entry points. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write tables also take a ``target``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains equivalent DuckDB queries for the jobs.
"""

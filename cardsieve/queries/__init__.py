"""Predefined queries that run the jobs and reports on a data directory. Each takes `(spark, data_dir)`.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the data read back
from it. Order-dependent streaming queries replay their table in the required order and restart the job
halfway through. Most queries have a matching constant that holds the equivalent DuckDB SQL.
"""

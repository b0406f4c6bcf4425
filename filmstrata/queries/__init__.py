"""Predefined queries, each taking a Spark session and a dataset or lake directory.

Queries that write data use a scratch lake under `spark.checkpoint.dir` and return what they read
back, so no query modifies its input. To update a persistent lake, call the underlying job or use
the command line.

The `sql` folder contains the equivalent DuckDB queries, and the tests compare the results.
"""

"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and never modify the
dataset. Each query package includes ``.sql`` files with equivalent DuckDB queries, which the tests compare
against the Spark results.
"""

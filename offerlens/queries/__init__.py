"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. To override the output
directory or any other setting, call the underlying job or operator directly.

The ``*_sql`` modules contain DuckDB SQL reference implementations, written for clarity rather than
scale. The tests compare the Spark results against them.
"""

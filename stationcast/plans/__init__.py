"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`; to choose the path,
call the underlying job. The `*_sql` modules contain equivalent DuckDB SQL queries, which the
tests use as reference implementations.
"""

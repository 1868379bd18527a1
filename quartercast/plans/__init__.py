"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write data also take an ``output_dir``. If it is omitted, they write to the shared
scratch directory, where files are kept for the lifetime of the application. Each module has a
matching ``_sql`` module with the DuckDB SQL reference implementations that the tests check against.
"""

"""Queries and jobs composed from the operators.

Each query exists at two levels: a function over DataFrames (for composition) and a function
of `(spark, data_dir)` that reads the raw tables from a data directory and returns the result.
"""

"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write
tables also take ``out_dir``. The corresponding ``*_sql`` module contains an equivalent DuckDB
query, which the tests use as a reference.
"""

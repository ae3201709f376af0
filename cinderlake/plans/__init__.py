"""Load jobs and reports for the fire data mart.

Most modules pair a DataFrame transformation with a ``(spark, data_dir)`` entry point that runs it
on the tables in a dataset directory. The ``sql`` directory holds equivalent DuckDB queries for the
exact results, which the tests use as a reference.
"""

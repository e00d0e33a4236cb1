"""Predefined jobs and reports over a data directory, each a function of ``(spark, data_dir)``.

Jobs that write tables use a new scratch lakehouse and return the stored data. The ``sql``
directory contains equivalent DuckDB queries, which the tests use as reference implementations.
"""

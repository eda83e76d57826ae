"""Batch jobs over a folder of tables.

Every job takes ``(spark, tables)`` and returns a DataFrame. Jobs that write files also take an
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as reference implementations.
"""

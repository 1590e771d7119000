"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new directory
under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, the matching ``*_sql`` module
provides an independent DuckDB reference implementation, and the tests compare the two results.
"""

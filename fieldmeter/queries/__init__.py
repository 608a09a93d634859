"""Predefined queries that run each job against a directory of sensor fleet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. All job output is written to a new
scratch directory under ``spark.checkpoint.dir``, so a query never touches production outputs.

Each query with an exact expected result is followed by a ``_SQL`` constant containing a DuckDB
reference implementation, written for clarity rather than scalability. The tests compare the two.
"""

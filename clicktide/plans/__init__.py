"""Predefined queries over a directory of Parquet tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Where a query can be expressed in SQL, the
adjacent ``*_sql`` module holds the DuckDB equivalent, and the tests compare the two.
"""

"""Predefined queries over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains one
``<table>.parquet`` file or directory for each table in :mod:`basketloom.sources.schemas`.
Intermediate results are written to scratch space.

Each query module has a matching ``*_sql`` module with reference implementations in plain DuckDB
SQL. The tests compare their results.
"""

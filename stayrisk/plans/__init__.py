"""Predefined queries over a directory of booking tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. A query module's matching ``*_sql`` module
computes the same results in DuckDB SQL, as an independent reference implementation for the tests.
"""

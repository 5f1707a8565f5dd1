"""Predefined queries over a directory of the service's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to scratch
space; to choose the output paths, call the underlying job directly. The ``_sql`` modules define
equivalent queries in plain DuckDB SQL, which the tests use as a reference implementation.
"""

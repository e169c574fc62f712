"""Feature tables, reports and models for the passenger and retail data.

Functions that take ``(spark, data_dir)`` are entry points: they read the Parquet tables in ``data_dir``.
Those that also write files accept an ``output`` directory, which defaults to a new one under the shared directory.
Each ``*_sql`` module is the DuckDB SQL reference implementation of its sibling module; the tests compare the two.
"""

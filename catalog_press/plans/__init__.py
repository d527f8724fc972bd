"""Batch jobs, grouped by domain.

Each job has two parts: a DataFrame transformation with the core logic, and a ``(spark, source)``
entry point that opens the snapshots, runs the transformation and writes the output table, if any.
Each domain's ``plain_sql`` module provides DuckDB reference queries that the tests compare against.
"""

"""Predefined queries, each taking a Spark session and a directory of input tables.

Queries that write data use a new lake under the shared scratch directory. Where a result can be
expressed in SQL, the matching ``*_sql`` module holds an independent DuckDB reference query that
the tests compare against.
"""

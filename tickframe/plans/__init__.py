"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each ``*_sql`` module contains the equivalent DuckDB SQL for its sibling module. The library never
runs that SQL; the tests use it as a reference to compare results.
"""

"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)``.

A query selects its tables and parameters and delegates to the operators and jobs. If a job writes
files, the query runs it in scratch space and returns the written output. Each query is paired with
an independent DuckDB SQL reference implementation, and the tests compare their results.
"""

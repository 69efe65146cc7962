"""Runnable jobs, composed from the operators.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and returns a
DataFrame. A job that writes files also takes ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Each ``*_sql`` module reimplements the corresponding jobs in plain
single-node DuckDB SQL, which the tests use as a reference.
"""

"""Batch jobs. Each takes a Spark session and a ``source``, usually the input folder, and returns its result.

Jobs that write output take an ``out_dir``, which defaults to a new folder under the
session's ``spark.checkpoint.dir``. They return the rows as stored.

Each ``<name>_sql`` module holds independent DuckDB reference queries used to test ``<name>``.
"""

"""Predefined jobs that read the tables in ``schemas.INPUT_TABLE_SCHEMAS`` from a data folder.

Each job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write data also
accept ``output``, a dedicated folder that defaults to a new one under ``spark.checkpoint.dir``.
Streaming jobs process all available data and then stop. Rerunning with the same ``output``
resumes from the previous run.

A job module's companion ``_sql`` module defines equivalent reference queries in DuckDB SQL. The
tests compare their results.
"""

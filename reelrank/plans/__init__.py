"""Batch jobs that compute a result from a directory of input tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
``*_sql`` module holds brute-force DuckDB SQL reference queries for the corresponding jobs, which
the tests compare the job results against.
"""

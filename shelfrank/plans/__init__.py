"""Batch jobs. Each takes a Spark session and a data directory and returns a DataFrame.

Each module lists its jobs in ``JOBS``, which exposes them to the CLI. Jobs that write output also
take ``output_dir``. A companion ``*_sql`` module defines the expected results as DuckDB reference
queries, which the tests compare the jobs against.
"""

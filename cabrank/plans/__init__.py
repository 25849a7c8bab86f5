"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs that write output also take an
``output_dir``, which defaults to a new directory in the cluster's shared scratch space.

Each ``*_sql`` module holds brute-force DuckDB reference queries for the corresponding jobs.
"""

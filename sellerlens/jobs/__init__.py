"""Runnable jobs: each reads the landed tables from a data folder and returns a DataFrame.

A job is a function `(spark, folder)`; `folder` holds one `<table>.parquet`
per input table. Jobs that can be stated in SQL carry that statement as a
module constant next to the job (DuckDB dialect, over views named after the
tables), used to check the Spark plan against an independent engine.
"""

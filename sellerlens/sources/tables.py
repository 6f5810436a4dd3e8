"""Reading the landed tables.

A data folder holds one Parquet dataset per table, named `<table>.parquet`
(a file or a directory of part files). Reading through `spark.read.parquet`
keeps predicate pushdown and column pruning at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))

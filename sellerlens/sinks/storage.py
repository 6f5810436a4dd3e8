"""Storing report tables through the Spark catalog.

* `conform_types` gives each column its storage type: name rules first, then
  the data type.
* `ensure_table` creates a table from a frame's schema when it is missing
  (also for empty input) and never alters an existing one.
* `append_table` appends by column name and reports the rows written. Spark's
  file commit makes a failed write leave nothing committed; the error is
  raised, never swallowed.
* `overwrite_table` writes the new rows to a fresh folder and then points
  the table at it, so readers see either the old or the new rows, never a
  partly written table. Rerunning it replaces rows instead of adding them.
* `merge_by_key` keeps the last row per key over the table and the incoming
  rows, and stores the result the same way; merging the same rows again
  changes nothing.

Row counts come from an `Observation` on the write itself, so no extra job
counts the rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.functions.text import quoted

UINT32_MAX = 4_294_967_295

# Storage types chosen by column name; these win over the data-type rules.
UNSIGNED_ID_COLUMNS = ("Customer ID", "CustomerID", "customer_id")
INT32_COLUMNS = ("Recency", "Frequency", "RFM_Score", "recency", "frequency", "rfm_score")
INT8_COLUMNS = ("R_Score", "F_Score", "M_Score", "r_score", "f_score", "m_score")


def _storage_type(field: T.StructField, narrow_booleans: bool = False) -> T.DataType:
    name, dt = field.name, field.dataType
    if name in UNSIGNED_ID_COLUMNS:
        return T.LongType()
    if name in INT32_COLUMNS:
        return T.IntegerType()
    if name in INT8_COLUMNS:
        return T.ByteType()
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.IntegerType()
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    if isinstance(dt, T.BooleanType):
        return T.ByteType() if narrow_booleans else T.BooleanType()
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return dt
    return T.StringType()


def conform_types(df: DataFrame, narrow_booleans: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every column but those in `keep` to its storage type, keeping names, order and values.

    Customer IDs must fit in unsigned 32 bits and the job fails otherwise;
    integer narrowing fails on overflow (ANSI casts) instead of wrapping.
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        target = field.dataType if field.name in keep else _storage_type(field, narrow_booleans)
        c = F.col(quoted(field.name))
        if field.name in UNSIGNED_ID_COLUMNS:
            as_long = c.cast("long")
            c = F.when(
                as_long.isNotNull() & ((as_long < 0) | (as_long > UINT32_MAX)),
                F.raise_error(F.concat(F.lit(f"{field.name} outside unsigned 32 bits: "), as_long.cast("string"))),
            ).otherwise(as_long)
            cols.append(c.cast(target).alias(field.name))
        else:
            cols.append(c.cast(target).alias(field.name))
    return df.select(*cols)


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes null; other columns are untouched."""
    cols = [
        F.when(~F.isnan(quoted(f.name)), F.col(quoted(f.name))).alias(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType))
        else F.col(quoted(f.name))
        for f in df.schema.fields
    ]
    return df.select(*cols)


# --------------------------------------------------------------------------
# Catalog tables
# --------------------------------------------------------------------------


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _fresh_folder(spark: SparkSession, table: str) -> str:
    """A new folder for one stored version of `table`, beside its database."""
    db, _, name = table.rpartition(".")
    db_location = spark.catalog.getDatabase(db.strip("`") or spark.catalog.currentDatabase()).locationUri
    return os.path.join(db_location, f"{name.strip('`')}__v_{uuid.uuid4().hex[:16]}")


def schema_rows(spark: SparkSession, table: str) -> DataFrame:
    """One row per column of a stored table: position, column_name, data_type."""
    fields = spark.table(table).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def ensure_table(df: DataFrame, table: str) -> bool:
    """Create `table` with the frame's columns (all nullable) if it is missing.

    An existing table is left exactly as it is, even when its columns
    differ. Returns True when the table was created.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return False
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    location = _fresh_folder(spark, table)
    spark.createDataFrame([], nullable).write.format("parquet").option("path", location).saveAsTable(table)
    return True


def append_table(df: DataFrame, table: str) -> int:
    """Append rows matched to the table's columns by name; return the rows written.

    Columns missing from the frame raise; extra columns raise too, so no
    value is dropped silently.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    missing = [f.name for f in target.fields if f.name not in df.columns]
    extra = [c for c in df.columns if c not in target.fieldNames()]
    if missing or extra:
        raise ValueError(f"columns do not match {table}: missing {missing}, extra {extra}")
    ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    ordered.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return int(obs.get["rows"])


def sort_key(df: DataFrame) -> str:
    """The first numeric column, else the first column."""
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NumericType):
            return f.name
    return df.columns[0]


def point_table(spark: SparkSession, table: str, location: str) -> None:
    """Make `table` show the Parquet files at `location`, with their columns; create it if needed.

    With unchanged columns this is one catalog change. Otherwise the table is registered anew under
    its name. Files of the old version stay: a table that owns its files is renamed, not dropped.
    """
    if spark.catalog.tableExists(table):
        old, new = spark.table(table).schema, spark.read.parquet(location).schema
        if [(f.name, f.dataType) for f in old] == [(f.name, f.dataType) for f in new]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return
        if spark.catalog.getTable(table).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {table}")
        else:
            spark.sql(f"ALTER TABLE {table} RENAME TO {table.rstrip('`')}_before_{uuid.uuid4().hex[:8]}{'`' * table.endswith('`')}")
    spark.catalog.createTable(table, path=location, source="parquet")


def overwrite_table(df: DataFrame, table: str, sort: bool = False, partitions: int | None = None) -> int:
    """Replace the rows of `table` (creating it if needed); return the rows written.

    The rows go to a fresh folder first; only after that write has committed
    is the table pointed at the folder, and takes its columns.
    With `sort=True` the rows are range-partitioned and sorted on the first
    numeric column (else the first column), the layout the report tables
    are stored in.
    """
    spark = df.sparkSession
    location = _fresh_folder(spark, table)
    out = df
    if sort:
        key = sort_key(df)
        out = (out.repartitionByRange(partitions, key) if partitions else out.repartitionByRange(key)).sortWithinPartitions(key)
    obs = Observation(f"overwrite_{uuid.uuid4().hex[:8]}")
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
    rows = int(obs.get["rows"])
    point_table(spark, table, location)
    return rows


def sorted_write(df: DataFrame, table: str, partitions: int | None = None) -> int:
    """Store `df` ordered by its first numeric column, else its first column."""
    return overwrite_table(df, table, sort=True, partitions=partitions)


def merge_by_key(incoming: DataFrame, table: str, keys: Sequence[str], order_desc: Sequence[Column]) -> int:
    """Upsert `incoming` into `table`: per key keep the first row in `order_desc`.

    `order_desc` must rank the row to keep first (for example a sequence
    number descending). The table and the incoming rows are combined, the
    winner per key is chosen, and the result replaces the table atomically.
    Merging the same rows again gives the same table.
    """
    spark = incoming.sparkSession
    if spark.catalog.tableExists(table):
        current = spark.table(table)
        combined = current.unionByName(incoming.select(*current.columns))
    else:
        combined = incoming
    w = Window.partitionBy(*keys).orderBy(*order_desc)
    winners = combined.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
    # The winners are written to a new folder, so reading the current
    # version while writing the next one never touches the same files.
    return overwrite_table(winners, table)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partitions: int = 8,
    batch_size: int = 10_000,
) -> int:
    """Append rows to a database table through Spark's JDBC writer; return the rows written.

    Each of `partitions` tasks writes its rows over its own connection in
    batches; columns are matched by name (the frame's column names must be
    the table's). A failed task fails the job instead of losing its chunk.
    The database's JDBC driver must be on the classpath.
    """
    obs = Observation(f"jdbc_{uuid.uuid4().hex[:8]}")
    writer = (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .repartition(partitions)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(partitions))
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return int(obs.get["rows"])

"""Structured Streaming upkeep of report tables as landed sheets arrive.

Each stream reads the landed rows of a folder (one or more Parquet files
per workbook, picked up a workbook at a time), keeps its per-key state in
Spark's checkpointed state store, and upserts the keys that changed in a
micro-batch into a catalog table through `foreachBatch`. An upsert writes
only the changed keys; the table is a view that shows each key's newest row.

Replays are harmless: a micro-batch that is run again after a failure
writes the same values (the state store holds final per-key winners), and
every stored step records the batch that produced it, so a step that
already committed for a batch is skipped when the batch is replayed.
Restarting a stream with the same checkpoint folder resumes after the last
committed batch.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sellerlens.config import AS_OF
from sellerlens.functions.dates import as_of_literal, month_of, whole_days_between
from sellerlens.functions.text import blank, null_to_empty, quoted, strip
from sellerlens.session import checkpoint_root

_BATCH_TAG = re.compile(r"__s([0-9a-f]*)_b(-?\d+)_[0-9a-f]+/?$")
_PART = re.compile(r"_version=(\d+)/_batch=s([0-9a-f]*)_b(-?\d+)$")
#: Sets of changed keys that an upserted table consists of at most, before they are merged into one.
MOST_PARTS = 50


# --------------------------------------------------------------------------
# Batch-tagged table versions
# --------------------------------------------------------------------------


class Batch(int):
    """A micro-batch's number, with the stream that counts so: numbers of another checkpoint mean nothing here."""

    stream = ""


def committed_batch(spark: SparkSession, table: str, batch_id: int) -> int:
    """The last micro-batch of `batch_id`'s stream whose result the table holds (-1 when none)."""
    if not spark.catalog.tableExists(table):
        return -1
    if spark.catalog.tableExists(_changes_of(table)):
        return max((batch for _, stream, batch in _parts(spark, table) if stream == getattr(batch_id, "stream", "")), default=-1)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    found = _BATCH_TAG.search(rows[0]["data_type"]) if rows else None
    return int(found.group(2)) if found and found.group(1) == getattr(batch_id, "stream", "") else -1


def _new_location(spark: SparkSession, table: str, batch_id: int) -> str:
    """A new folder beside the table's database, tagged with the micro-batch."""
    db, _, name = table.rpartition(".")
    db_location = spark.catalog.getDatabase(db.strip("`")).locationUri
    return os.path.join(db_location, f"{name.strip('`')}__s{getattr(batch_id, 'stream', '')}_b{int(batch_id)}_{uuid.uuid4().hex[:12]}")


def write_batch_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Store `df` as the table's new version, tagged with the micro-batch that made it."""
    spark = df.sparkSession
    location = _new_location(spark, table, batch_id)
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")


def _changes_of(table: str) -> str:
    """The table that holds all changes of an upserted one."""
    return f"{table.rstrip('`')}_changes{'`' * table.endswith('`')}"


def _parts(spark: SparkSession, table: str) -> list[tuple[int, str, int]]:
    """Version, stream and micro-batch of each set of changes that an upserted table consists of."""
    found = (_PART.search(r[0]) for r in spark.sql(f"SHOW PARTITIONS {_changes_of(table)}").collect())
    return [(int(p.group(1)), p.group(2), int(p.group(3))) for p in found]


def _part_spec(version: int, stream: str, batch: int) -> str:
    return f"PARTITION (_version = {version}, _batch = 's{stream}_b{batch}')"


def _create_upserted(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str], batch_id: int) -> None:
    """An empty table of changes, and `table` as the view of each key's newest row in it.

    If `table` is there as a plain table, its rows become the first part and it is renamed.
    """
    plain = spark.catalog.tableExists(table)
    if plain and spark.catalog.getTable(table).tableType == "VIEW":
        return
    changes = _changes_of(table)
    held = committed_batch(spark, table, batch_id)
    schema = spark.table(table).schema if plain else schema
    if not spark.catalog.tableExists(changes):
        stored = [(f.name, f.dataType) for f in schema] + [("_version", T.LongType()), ("_batch", T.StringType())]
        empty = spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in stored])
        empty.write.format("parquet").partitionBy("_version", "_batch").option("path", _new_location(spark, changes, -1)).saveAsTable(changes)
    if plain:
        location = _new_location(spark, table, batch_id)
        spark.table(table).write.mode("errorifexists").parquet(location)
        first = _part_spec(0, getattr(batch_id, "stream", ""), held)
        spark.sql(f"ALTER TABLE {changes} ADD IF NOT EXISTS {first} LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {table} RENAME TO {table.rstrip('`')}_before_{uuid.uuid4().hex[:8]}{'`' * table.endswith('`')}")
    shown = ", ".join(quoted(c) if c in keys else f"max_by({quoted(c)}, _version) AS {quoted(c)}" for c in schema.fieldNames())
    spark.sql(f"CREATE VIEW {table} AS SELECT {shown} FROM {changes} GROUP BY {', '.join(map(quoted, keys))}")


def upsert_keys(changed: DataFrame, table: str, keys: Sequence[str], batch_id: int) -> None:
    """Replace the table's rows for the keys in `changed` (insert new keys), once per batch.

    Only the changed rows are written, so a batch costs as much as it changes, however large the table
    is. After `MOST_PARTS` batches the changes are merged. `changed` holds each key once and is computed
    once, also when the batch is replayed: a stream's state needs that.
    """
    spark = changed.sparkSession
    _create_upserted(spark, table, changed.schema, keys, batch_id)
    location = _new_location(spark, table, batch_id)
    columns = [F.col(quoted(f.name)).cast(f.dataType).alias(f.name) for f in spark.table(table).schema]
    changed.select(*columns).write.mode("errorifexists").parquet(location)
    if committed_batch(spark, table, batch_id) >= batch_id:
        return
    parts = _parts(spark, table)
    version = max((v for v, _, _ in parts), default=0) + 1
    own = getattr(batch_id, "stream", ""), int(batch_id)
    spark.sql(f"ALTER TABLE {_changes_of(table)} ADD {_part_spec(version, *own)} LOCATION '{location}'")
    if len(parts) >= MOST_PARTS:
        _merge_parts(spark, table, batch_id)


def _merge_parts(spark: SparkSession, table: str, batch_id: int) -> None:
    """Store the newest row of every key as one part. Older parts leave the table afterwards; their files stay."""
    parts, location = _parts(spark, table), _new_location(spark, table, batch_id)
    spark.table(table).write.mode("errorifexists").parquet(location)
    merged = max(v for v, _, _ in parts) + 1, getattr(batch_id, "stream", ""), int(batch_id)
    spark.sql(f"ALTER TABLE {_changes_of(table)} ADD {_part_spec(*merged)} LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {_changes_of(table)} DROP {', '.join(_part_spec(*p) for p in parts)}")


def ensure_empty(spark: SparkSession, table: str, schema: T.StructType) -> None:
    if not spark.catalog.tableExists(table):
        write_batch_version(spark.createDataFrame([], schema), table, -1)


def read_landed(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Landed rows as a stream, `files_per_batch` Parquet files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (for scheduled catch-up runs)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, mode: str, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    spark = df.sparkSession
    checkpoint_root(spark)

    def numbered(batch: DataFrame, number: int) -> None:
        # Spark keeps the stream's own id in its checkpoint, so restarts have the same one.
        known = spark.read.text(os.path.join(checkpoint, "metadata")).first()[0]
        batch_id = Batch(number)
        batch_id.stream = json.loads(known)["id"].replace("-", "")
        handle(batch, batch_id)

    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(numbered)
        .start()
    )


# --------------------------------------------------------------------------
# Order-level sales
# --------------------------------------------------------------------------

ORDER_FIELDS = ["row_id", "file_id", "sheet_row", "order_id", "date", "sku", "qty", "amount", "currency", "customer_id", "status"]


def _winner_key(date: Column, row_id: Column) -> Column:
    # Larger is better: a date beats no date, a later date beats an earlier
    # one, and on equal dates the lower row_id (earlier in sheet order) wins.
    return F.struct(date.isNotNull().alias("dated"), date.alias("date"), (-row_id).alias("neg_row"))


def order_winners(rows: DataFrame) -> DataFrame:
    """Per order ID ('' for null) the latest row; works on streams (state per order) and batches."""
    keyed = rows.select(
        null_to_empty("order_id").alias("order_id"),
        F.struct(
            _winner_key(F.col("date"), F.col("row_id")).alias("k"),
            F.struct(*[F.col(c) for c in ORDER_FIELDS if c != "order_id"]).alias("v"),
        ).alias("w"),
    )
    best = keyed.groupBy("order_id").agg(F.max("w").alias("w"))
    return best.select("order_id", *[F.col(f"w.v.{c}").alias(c) for c in ORDER_FIELDS if c != "order_id"])


def start_sales_dedup(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    orders_table: str,
    currencies_table: str,
    checkpoint: str,
    demand_table: str | None = None,
    files_per_batch: int = 1,
) -> list[StreamingQuery]:
    """Keep the order-level sales table (raw kept rows) and the set of currencies up to date.

    With `demand_table`, monthly demand per (sku, month) is kept too: when an
    order's kept row changes, its old row's quantity is taken out of its old
    (sku, month) and the new row's added.
    """
    rows = read_landed(spark, source, schema, files_per_batch)
    winners = order_winners(rows)

    def apply(changed: DataFrame, batch_id: int) -> None:
        if demand_table is not None:
            changed = changed.checkpoint(eager=True)
            _retract_and_add(changed, orders_table, demand_table, batch_id)
        upsert_keys(changed, orders_table, ["order_id"], batch_id)

    currencies = (
        rows.where(~blank("currency")).groupBy("currency").agg(F.count("*").alias("rows"))
    )

    def apply_currencies(changed: DataFrame, batch_id: int) -> None:
        upsert_keys(changed, currencies_table, ["currency"], batch_id)

    return [
        _start(winners, "update", os.path.join(checkpoint, "orders"), apply),
        _start(currencies, "update", os.path.join(checkpoint, "currencies"), apply_currencies),
    ]


DEMAND_SCHEMA = T.StructType(
    [T.StructField("sku", T.StringType()), T.StructField("month", T.StringType()),
     T.StructField("qty", T.LongType()), T.StructField("lines", T.LongType())]
)


def _demand_lines(rows: DataFrame, sign: int) -> DataFrame:
    return rows.where(F.col("date").isNotNull()).select(
        null_to_empty("sku").alias("sku"),
        month_of("date").alias("month"),
        (F.coalesce(F.col("qty"), F.lit(0)) * sign).cast("long").alias("qty"),
        F.lit(sign).cast("long").alias("lines"),
    )


def _retract_and_add(changed: DataFrame, orders_table: str, demand_table: str, batch_id: int) -> None:
    spark = changed.sparkSession
    ensure_empty(spark, demand_table, DEMAND_SCHEMA)
    if committed_batch(spark, demand_table, batch_id) >= batch_id:
        return
    if spark.catalog.tableExists(orders_table) and committed_batch(spark, orders_table, batch_id) < batch_id:
        old = spark.table(orders_table).join(changed.select("order_id"), "order_id", "left_semi")
    else:
        old = changed.limit(0)
    delta = _demand_lines(old, -1).unionByName(_demand_lines(changed, 1))
    current = spark.table(demand_table)
    totals = (
        current.unionByName(delta)
        .groupBy("sku", "month")
        .agg(F.sum("qty").cast("long").alias("qty"), F.sum("lines").cast("long").alias("lines"))
        .where(F.col("lines") > 0)
    )
    write_batch_version(totals, demand_table, batch_id)


def sales_table_view(spark: SparkSession, orders_table: str, currencies_table: str) -> DataFrame:
    """The order-level sales: kept rows, with the lone-currency fill decided over all rows seen."""
    cur = spark.table(currencies_table).agg(
        F.struct(F.count("*").alias("n"), F.min("currency").alias("value"))
    ).scalar()
    orders = spark.table(orders_table)
    texts = [f.name for f in orders.schema.fields if isinstance(f.dataType, T.StringType)]
    out = orders.select(*[null_to_empty(c).alias(c) if c in texts else F.col(c) for c in orders.columns])
    return out.withColumn(
        "currency", F.when(blank("currency") & (cur["n"] == 1), cur["value"]).otherwise(F.col("currency"))
    )


# --------------------------------------------------------------------------
# Per-key running aggregates
# --------------------------------------------------------------------------


def start_last_sale(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                    files_per_batch: int = 1) -> StreamingQuery:
    """Latest sale time per raw SKU over all arriving rows (late rows included)."""
    rows = read_landed(spark, source, schema, files_per_batch).where(F.col("sku").isNotNull())
    last = rows.groupBy("sku").agg(F.max("date").alias("last_sale"))
    return _start(last, "update", checkpoint, lambda df, b: upsert_keys(df, table, ["sku"], b))


def last_sale_view(spark: SparkSession, table: str, as_of: str = AS_OF) -> DataFrame:
    t = spark.table(table)
    return t.select("sku", "last_sale", whole_days_between("last_sale", as_of_literal(as_of)).alias("days_since_last_sale"))


def start_customer_orders(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Per (customer, order): latest date and total amount, over all arriving rows.

    State is kept per (customer, order) rather than per customer, so a
    customer with a very large number of orders never holds one huge state
    entry; recency, frequency and monetary value are then one aggregation
    over this table.
    """
    rows = read_landed(spark, source, schema, files_per_batch).where(
        F.col("customer_id").isNotNull() & F.col("date").isNotNull()
    )
    per_order = rows.groupBy("customer_id", null_to_empty("order_id").alias("order_id")).agg(
        F.max("date").alias("last_date"), F.sum("amount").alias("amount")
    )
    return _start(
        per_order, "update", checkpoint,
        lambda df, b: upsert_keys(df, table, ["customer_id", "order_id"], b),
    )


def customer_rfm_view(spark: SparkSession, table: str, as_of: str = AS_OF) -> DataFrame:
    t = spark.table(table)
    agg = t.groupBy("customer_id").agg(
        F.max("last_date").alias("_last"),
        F.count("*").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).cast("double").alias("monetary"),
    )
    return agg.select(
        "customer_id",
        whole_days_between("_last", as_of_literal(as_of)).alias("recency"),
        F.col("frequency").cast("long"),
        "monetary",
    )


CATALOG_FIELDS = ["row_id", "design_no", "category", "color", "size", "stock", "price"]


def start_catalog(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                  files_per_batch: int = 1) -> StreamingQuery:
    """Latest product row per normalised SKU code (blank codes left out), state per SKU."""
    rows = read_landed(spark, source, schema, files_per_batch).where(~blank("sku_code"))
    keyed = rows.select(
        F.upper(strip(F.col("sku_code"))).alias("sku"),
        F.struct(*[F.col(c) for c in CATALOG_FIELDS]).alias("v"),
    )
    best = keyed.groupBy("sku").agg(F.max("v").alias("v")).select("sku", *[F.col(f"v.{c}").alias(c) for c in CATALOG_FIELDS])
    return _start(best, "update", checkpoint, lambda df, b: upsert_keys(df, table, ["sku"], b))


# --------------------------------------------------------------------------
# Decoding cells as they arrive
# --------------------------------------------------------------------------


def start_cell_decoding(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    workbooks: DataFrame,
    cells_table: str,
    rows_table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Decode Sales-sheet rows as their cells arrive, possibly over several micro-batches.

    Cells are held in a table (copies of a cell collapse to one). After each
    micro-batch the rows of the workbooks it touched are decoded again from
    all their cells so far, so every row ends up exactly once. The cells of a
    workbook wait in the table until its header row has arrived.
    """
    from sellerlens.sources.cells import SALES_SCHEMA, decode_sales_cells

    checkpoint_root(spark)
    cells = read_landed(spark, source, schema, files_per_batch)
    books = workbooks.select("file_id", "date1904").checkpoint(eager=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("sheet") == "Sales").checkpoint(eager=True)
        if committed_batch(spark, cells_table, batch_id) < batch_id:
            if spark.catalog.tableExists(cells_table):
                merged = spark.table(cells_table).unionByName(batch).dropDuplicates(["file_id", "sheet", "row_num", "col_num"])
            else:
                merged = batch.dropDuplicates(["file_id", "sheet", "row_num", "col_num"])
            write_batch_version(merged.checkpoint(eager=True), cells_table, batch_id)
        if committed_batch(spark, rows_table, batch_id) < batch_id:
            touched = batch.select("file_id").distinct()
            held = spark.table(cells_table).join(touched, "file_id", "left_semi")
            headed = held.where(F.col("row_num") == 1).select("file_id").distinct()
            held = held.join(headed, "file_id", "left_semi")
            decoded = decode_sales_cells(held, books)
            ensure_empty(spark, rows_table, SALES_SCHEMA)
            current = spark.table(rows_table)
            kept = current.join(touched, "file_id", "left_anti")
            write_batch_version(kept.unionByName(decoded).checkpoint(eager=True), rows_table, batch_id)

    return _start(cells, "append", checkpoint, apply)

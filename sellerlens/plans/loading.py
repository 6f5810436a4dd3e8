"""Loading and upkeep: writing the report tables, upserts and landing new workbooks."""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.functions.text import blank, null_to_empty, quoted, strip
from sellerlens.operators import cleaning as C
from sellerlens.plans import tables as P
from sellerlens.session import checkpoint_root, new_work_folder
from sellerlens.sinks import storage as S
from sellerlens.sources import cells as X
from sellerlens.sources.xlsx import read_files, read_workbooks, report_unreadable

log = logging.getLogger(__name__)

REPORT_TABLES = ("customer", "products", "sales", "stock_fns", "sku_analysis_xyz", "dim_TypeOfStatus")


#: Columns that say where a row came from.
ROW_NUMBERS = ("row_id", "file_id", "sheet_row")


def work_database(spark: SparkSession, purpose: str) -> str:
    """A fresh database in a new folder under the shared checkpoint folder."""
    folder = new_work_folder(spark, purpose)
    name = "sellerlens_" + folder.rsplit("-", 1)[-1]
    return S.create_database(spark, name, folder)


def store_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Write `df` as table `name`, in place of its earlier rows, and return the stored table.

    Without a database the table goes to a fresh one under the shared checkpoint folder.
    """
    table = f"`{database or work_database(df.sparkSession, name)}`.`{name}`"
    rows = S.overwrite_table(df, table, sort=True)
    log.info("wrote %d rows to %s", rows, table)
    return df.sparkSession.table(table)


def write_tables(tables: dict[str, DataFrame], database: str) -> list[tuple[str, int]]:
    """Overwrite each table in `database`; return (table_name, rows written) per table.

    Each table is written to a fresh folder and swapped in, so a run that
    stops part-way leaves every table either at its previous rows or at the
    new ones; running again replaces rows instead of adding them. A failed
    write raises. Columns take their storage types; row and file numbers stay
    64 bits wide, since they count all rows ever landed.
    """
    written = []
    for name, df in tables.items():
        rows = S.overwrite_table(
            S.conform_types(S.nan_to_null(df), keep=ROW_NUMBERS), f"`{database}`.`{name}`", sort=True)
        log.info("wrote %d rows to %s.%s", rows, database, name)
        written.append((name, rows))
    return written


def report_product_problems(products_raw: DataFrame) -> dict[str, int]:
    """Log how many designs conflict and how many product rows have an empty or repeated SKU code."""
    conflicts = C.dependency_conflicts(products_raw)
    n_conflicts = conflicts.select("design_no").distinct().count()
    if n_conflicts:
        log.warning("%d designs have conflicting colour or category; they are left unfilled", n_conflicts)
    bad = {r["reason"]: r["n"] for r in C.flag_bad_keys(products_raw).groupBy("reason").agg(F.count("*").alias("n")).collect()}
    if bad:
        log.warning("product rows with empty SKU codes: %d, with repeated SKU codes: %d", bad.get("empty", 0), bad.get("repeated", 0))
    return {"conflicting_designs": n_conflicts, **bad}


def report_currencies(sales_raw: DataFrame) -> None:
    """Warn when several currencies occur: blank ones then stay blank."""
    C.warn_on_several_values(C.single_value_stats(C.fill_blanks(sales_raw), "currency").first(), "currency")


def report_removed_rows(sales_raw: DataFrame, kept: int) -> int:
    """Log and return how many sale rows repeat an order ID and were left out."""
    removed = sales_raw.count() - kept
    log.warning("removed %d sale rows that repeat an order ID, keeping the latest row of each order", removed)
    return removed


def load_all_tables(
    sales_raw: DataFrame, products_raw: DataFrame, database: str, clusters: DataFrame | None = None
) -> DataFrame:
    """Build and write the six report tables; one row per table with the rows written.

    Products and sales are written first; the stock and demand tables read them back, so neither is
    built twice. Further columns of the sales sheet are stored after the known ones.
    """
    spark = sales_raw.sparkSession
    report_product_problems(products_raw)
    report_currencies(sales_raw)
    sales = P.build_sales(sales_raw)
    further = [quoted(c) for c in sales.columns if c not in P.SALES_COLUMNS]
    written = write_tables({
        "products": P.build_products(products_raw, sales_raw),
        "sales": sales.select(*P.SALES_COLUMNS, *further),
    }, database)
    report_removed_rows(sales_raw, dict(written)["sales"])
    products, sales = (spark.table(f"`{database}`.`{name}`") for name in ("products", "sales"))
    written += write_tables({
        "customer": P.build_customer(sales_raw, clusters),
        "stock_fns": P.build_stock_fns(products, sales),
        "sku_analysis_xyz": P.build_sku_xyz_table(sales),
        "dim_TypeOfStatus": P.build_status_dim(spark),
    }, database)
    return spark.createDataFrame(written, "table_name string, rows bigint")


def load_workbooks(spark: SparkSession, pattern: str, database: str, clusters: DataFrame | None = None) -> DataFrame:
    """Read all workbooks that match `pattern` and write the six report tables from their sheets.

    Rows count in sheet order, workbooks in the order of their files' times, then paths. Cells are decoded
    once and stored; both sheets are built from them. Other columns of both sheets are kept as text.
    Returns one row per table with the rows written; running again replaces them.
    """
    checkpoint_root(spark)
    cells, flags = read_workbooks(spark, pattern)
    files = spark.read.format("binaryFile").load(pattern).select("path", F.col("modificationTime").alias("exported_at"))
    # Numbers rise with the order of the sorted files, without a window over all of them.
    books = (
        files.orderBy("exported_at", "path").withColumn("file_id", F.monotonically_increasing_id())
        .join(flags, "path").checkpoint()
    )
    cells = cells.join(books.select("path", "file_id"), "path").drop("path").checkpoint()
    return _load_cells(cells, books, database, clusters).drop("extra_columns")


def load_workbook_files(files: DataFrame, database: str, clusters: DataFrame | None = None) -> DataFrame:
    """Write the six report tables from workbooks given as rows (file_id, exported_at, content).

    Sheet order is that of exported_at, file_id and sheet row. Every further column of both sheets is
    kept under its header: those of the Sales sheet in sales, those of the Product sheet in products and
    stock_fns. Files that can't be read are reported and add no rows. Returns one row per table with the
    rows written and its further columns; running again replaces rows and columns.
    """
    cells, unreadable = read_files(files)
    report_unreadable(unreadable)
    books = cells.select("file_id", "date1904").distinct().join(files.select("file_id", "exported_at"), "file_id").checkpoint()
    return _load_cells(cells, books, database, clusters, as_written=True)


def _load_cells(cells: DataFrame, books: DataFrame, database: str, clusters: DataFrame | None, as_written: bool = False) -> DataFrame:
    of_sales = X.further_headers(cells, "Sales", X.SALES_HEADERS, as_written)
    of_products = X.further_headers(cells, "Product", X.PRODUCT_HEADERS, as_written)
    sales, products = (
        number_in_sheet_order(rows.join(books.select("file_id", "exported_at"), "file_id"), F.lit(-1)).drop("exported_at").checkpoint()
        for rows in (X.decode_sales_cells(cells, books, of_sales), X.decode_product_cells(cells, of_products))
    )
    written = load_all_tables(sales, products, database, clusters)
    kept = {"sales": of_sales, "products": of_products, "stock_fns": of_products}
    names = [(table, sorted(headers.values())) for table, headers in kept.items()]
    known = cells.sparkSession.createDataFrame(names, "table_name string, extra_columns array<string>")
    return written.join(known, "table_name", "left").withColumn("extra_columns", F.coalesce("extra_columns", F.expr("CAST(array() AS array<string>)")))


# --------------------------------------------------------------------------
# Upserts
# --------------------------------------------------------------------------


def arrival_order(phase: int, exported_at: Column, file_id: Column, row: Column) -> Column:
    """Sheet order across batches: landed rows (phase 0) first, then later exports."""
    return F.struct(
        F.lit(phase).alias("phase"),
        exported_at.cast("timestamp_ntz").alias("exported_at"),
        file_id.cast("long").alias("file_id"),
        row.cast("long").alias("row"),
    )


def catalog_key(sku_code: Column) -> Column:
    return F.upper(strip(sku_code))


def catalog_rows(products: DataFrame, phase: int, workbooks: DataFrame | None = None) -> DataFrame:
    """Product rows keyed by normalised SKU code, with their arrival order; blank codes left out."""
    keyed = products.where(~blank("sku_code")).withColumn("sku", catalog_key(F.col("sku_code")))
    if phase == 0:
        order = arrival_order(0, F.lit(None), F.lit(0), F.col("row_id"))
    else:
        keyed = keyed.join(workbooks.select("file_id", "exported_at"), "file_id", "left")
        order = arrival_order(phase, F.col("exported_at"), F.col("file_id"), F.col("sheet_row"))
    if "price" not in keyed.columns:
        keyed = keyed.withColumn("price", F.lit(None).cast("double"))
    return keyed.select(
        "sku", "file_id", "sheet_row", "design_no", "category", "color", "size", "stock", "price",
        order.alias("arrival"),
    )


def upsert_catalog(incoming: DataFrame, table: str) -> int:
    """Merge keyed product rows into the catalogue table: the latest arrival per SKU wins."""
    return S.merge_by_key(incoming, table, ["sku"], [F.col("arrival").desc()])


def _fill_decision(rows: DataFrame):
    stats = C.single_value_stats(rows.select(null_to_empty("currency").alias("currency")), "currency").first()
    C.warn_on_several_values(stats, "currency")
    return stats["value"] if stats["distinct_values"] == 1 else None


def upsert_orders(incoming: DataFrame, table: str, landed_raw: DataFrame) -> int:
    """Merge new sale rows into the order-level sales table, latest row per order ID.

    `incoming` rows carry an `arrival` order that places them after every
    landed row; the table holds the order-level rows built from
    `landed_raw`. A stored row is replaced only by a strictly later date
    (null dates last); among incoming rows the earlier arrival wins ties.

    Only orders touched by the incoming rows are recomputed, as long as the
    currency fill decides the same over landed and incoming rows as over the
    landed rows alone. When it does not (a first or a second currency
    appears), stored rows would carry the wrong fill, so the table is
    rebuilt from all raw rows instead.
    """
    spark = incoming.sparkSession
    before = _fill_decision(landed_raw)
    after = _fill_decision(landed_raw.select("currency").unionByName(incoming.select("currency")))
    current = spark.table(table)
    columns = current.columns
    if before != after:
        landed = landed_raw.withColumn("arrival", arrival_order(0, F.lit(None), F.lit(0), F.col("row_id")))
        both = landed.select(*columns, "arrival").unionByName(incoming.select(*columns, "arrival"))
        rebuilt = P.build_sales(both, tie_col="arrival").select(*columns)
        return S.overwrite_table(rebuilt, table)

    prepared = C.fill_blanks(incoming)
    if after is not None:
        prepared = prepared.withColumn("currency", F.when(blank("currency"), F.lit(after)).otherwise(F.col("currency")))
    stored = current.withColumn("_origin", arrival_order(0, F.lit(None), F.lit(0), F.lit(0)))
    new = prepared.withColumn("_origin", F.col("arrival")).select(*columns, "_origin")
    touched = new.select("order_id").distinct()
    stored_touched = stored.join(touched, "order_id", "left_semi")
    untouched = stored.join(touched, "order_id", "left_anti")
    w = Window.partitionBy("order_id").orderBy(F.col("date").desc_nulls_last(), F.col("_origin").asc())
    winners = (
        stored_touched.unionByName(new)
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )
    return S.overwrite_table(untouched.unionByName(winners).drop("_origin"), table)


# --------------------------------------------------------------------------
# Landing new workbooks
# --------------------------------------------------------------------------


def number_in_sheet_order(rows: DataFrame, base: Column) -> DataFrame:
    """Add row_id = base + position in (exported_at, file_id, sheet_row) order.

    Positions come from per-file offsets (a prefix sum over the files being
    landed) plus each row's position within its own sheet, so no window ever
    spans all rows.
    """
    per_file = rows.groupBy("file_id", "exported_at").agg(F.count("*").alias("_n"))
    before = Window.orderBy("exported_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("file_id").orderBy("sheet_row")
    return (
        rows.join(offsets, "file_id", "inner")
        .withColumn("row_id", (base + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_offset")
    )


@contextmanager
def _dynamic_partition_overwrite(spark: SparkSession):
    """Overwrite only the partitions being written (catalog inserts ignore the writer option)."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def create_landing_table(df: DataFrame, table: str) -> None:
    """A landing table partitioned by file, so a file can be re-landed on its own."""
    columns = [c for c in df.columns if c != "file_id"] + ["file_id"]
    location = S._fresh_folder(df.sparkSession, table)
    df.select(*columns).write.partitionBy("file_id").format("parquet").option("path", location).saveAsTable(table)


def land_workbooks(
    pending: DataFrame,
    sales_rows: DataFrame,
    product_rows: DataFrame,
    sales_table: str,
    products_table: str,
    loaded_table: str,
) -> DataFrame:
    """Append the decoded rows of pending files to the landing tables and record the files.

    `pending` lists files (file_id, path, exported_at); those already in
    `loaded_table` are skipped. New row_ids continue above the largest
    row_id of the landed files, ascending by (exported_at, file_id,
    sheet_row). The landing tables are partitioned by file, and each file's
    partition is overwritten rather than appended to, so a run that stopped
    after landing rows but before recording the file simply lands that file
    again. Files are recorded only after both sheets have committed.
    """
    spark = pending.sparkSession
    checkpoint_root(spark)
    loaded = spark.table(loaded_table).select("file_id")
    todo = pending.join(loaded, "file_id", "left_anti").select("file_id", "path", "exported_at")
    todo = todo.checkpoint(eager=True)
    counts = []
    for rows, table, label in ((sales_rows, sales_table, "sales_rows"), (product_rows, products_table, "product_rows")):
        current = spark.table(table)
        earlier = current.join(todo.select("file_id"), "file_id", "left_anti")
        base = earlier.select(F.coalesce(F.max("row_id"), F.lit(-1))).scalar()
        new = rows.join(todo.select("file_id", "exported_at"), "file_id", "inner")
        numbered = number_in_sheet_order(new, base).drop("exported_at")
        for c in current.columns:
            if c not in numbered.columns:
                numbered = numbered.withColumn(c, F.lit(None).cast(current.schema[c].dataType))
        ordered = numbered.select(*[F.col(f.name).cast(f.dataType) for f in current.schema.fields])
        ordered = ordered.checkpoint(eager=True)
        with _dynamic_partition_overwrite(spark):
            ordered.write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)
        counts.append(ordered.groupBy("file_id").agg(F.count("*").alias(label)))
    report = todo.join(counts[0], "file_id", "left").join(counts[1], "file_id", "left").select(
        "file_id",
        "path",
        F.coalesce(F.col("sales_rows"), F.lit(0)).cast("long").alias("sales_rows"),
        F.coalesce(F.col("product_rows"), F.lit(0)).cast("long").alias("product_rows"),
    )
    report = report.checkpoint(eager=True)
    S.append_table(report.select("file_id"), loaded_table)
    return report

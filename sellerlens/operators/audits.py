"""Audits of landed sheets: pasted-twice lines, copied workbooks, late rows, pending files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACEMENT_COLUMNS = ("row_id", "file_id", "sheet_row")


def value_columns(df: DataFrame, placement: Sequence[str] = PLACEMENT_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in placement]


def duplicate_lines(rows: DataFrame, placement: Sequence[str] = PLACEMENT_COLUMNS) -> DataFrame:
    """Groups of rows equal in every value column (nulls equal), with more than one row."""
    values = value_columns(rows, placement)
    return (
        rows.groupBy(*values)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count("*").alias("copies"),
            F.count_distinct("file_id").alias("files"),
        )
        .where(F.col("copies") > 1)
        .select("first_row_id", "copies", "files")
    )


def _row_hash(values: Sequence[str], salt: str) -> Column:
    # Null markers keep (null, 'a') and ('a', null) apart in the hash.
    parts = [F.lit(salt)]
    for c in values:
        parts.extend([F.isnull(c), F.col(c)])
    return F.xxhash64(*parts)


def sheet_fingerprints(rows: DataFrame, placement: Sequence[str] = PLACEMENT_COLUMNS) -> DataFrame:
    """Per file: its rows, its distinct rows, and two order-independent 64-bit hash sums of the distinct ones.

    Two files hold the same set of rows exactly when their fingerprints
    agree, up to a collision chance of about 2^-128. The sums are decimals,
    so they never overflow.
    """
    values = value_columns(rows, placement)
    return rows.groupBy("file_id", *values).agg(F.count("*").alias("_n")).groupBy("file_id").agg(
        F.sum("_n").alias("rows"),
        F.count("*").alias("tuples"),
        F.sum(_row_hash(values, "a").cast("decimal(20,0)")).alias("h1"),
        F.sum(_row_hash(values, "b").cast("decimal(20,0)")).alias("h2"),
    )


def _same_rows(rows: DataFrame, pairs: DataFrame, values: list[str]) -> DataFrame:
    """Of candidate (file_id, original_file_id, rows, tuples), those whose files hold the same distinct rows.

    Both files of a candidate have `tuples` distinct rows, so they are equal
    when that many of the copy's rows occur in the original (nulls equal to
    nulls). Only rows of candidate files are compared.
    """
    files = pairs.select("file_id").union(pairs.select(F.col("original_file_id").alias("file_id"))).distinct()
    held = rows.select("file_id", *values).join(files, "file_id", "left_semi").distinct()
    copy = held.join(pairs.select("file_id", "original_file_id"), "file_id")
    orig = held.select(F.col("file_id").alias("original_file_id"), *[F.col(c).alias(f"_o_{c}") for c in values])
    cond = [copy["original_file_id"] == orig["original_file_id"]] + [copy[c].eqNullSafe(orig[f"_o_{c}"]) for c in values]
    per_pair = copy.join(orig, cond, "left_semi").groupBy("file_id").agg(F.count("*").alias("_matched"))
    return pairs.join(per_pair, "file_id").where(F.col("_matched") == F.col("tuples")).select("file_id", "original_file_id", "rows")


def copied_files(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Files whose sheet holds the same distinct rows as another file's, with the original of each group.

    How often a row is repeated does not matter, since either sheet may hold
    lines pasted twice. Files are grouped by an order-independent fingerprint
    of their distinct rows, and each candidate is then confirmed row by row
    against the group's original, the earliest export of the group (ties to
    the lowest file_id).
    """
    prints = sheet_fingerprints(rows).join(workbooks.select("file_id", "exported_at"), "file_id", "inner")
    group = Window.partitionBy("tuples", "h1", "h2").orderBy("exported_at", "file_id")
    ranked = prints.withColumn("_pos", F.row_number().over(group)).withColumn(
        "original_file_id", F.first("file_id").over(group)
    )
    candidates = ranked.where(F.col("_pos") > 1).select("file_id", "original_file_id", "rows", "tuples")
    return _same_rows(rows, candidates, value_columns(rows))


def late_sale_rows(rows: DataFrame, workbooks: DataFrame, copies: DataFrame) -> DataFrame:
    """Sale rows dated before the latest strictly earlier export of the same shop (copies aside)."""
    books = workbooks.join(copies.select("file_id"), "file_id", "left_anti")
    earlier = (
        Window.partitionBy("shop").orderBy(F.unix_micros(F.col("exported_at").cast("timestamp")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    books = books.select("file_id", "exported_at", F.max("exported_at").over(earlier).alias("previous_exported_at"))
    kept_rows = rows.where(F.col("date").isNotNull()).join(copies.select("file_id"), "file_id", "left_anti")
    joined = kept_rows.join(books, "file_id", "inner").where(
        F.col("previous_exported_at").isNotNull() & (F.col("date") < F.col("previous_exported_at"))
    )
    from sellerlens.functions.dates import whole_days_between

    return joined.select(
        "row_id",
        "order_id",
        "date",
        "exported_at",
        "previous_exported_at",
        whole_days_between(F.col("date"), F.col("previous_exported_at")).alias("days_late"),
    )


def files_to_load(workbooks: DataFrame, *landed: DataFrame) -> DataFrame:
    """Workbook files none of whose sheets have been landed yet."""
    out = workbooks
    for table in landed:
        out = out.join(table.select("file_id").distinct(), "file_id", "left_anti")
    return out


def status_changes(rows: DataFrame) -> DataFrame:
    """Orders whose status differs between their sale rows: first and last status in sheet order.

    Later exports repeat an order with its updated status, so the first and
    last row of an order (by row_id) show where it started and where it
    ended. A null order ID or status counts as ''. The group-by combines
    map-side, so an order key with very many rows is still one small
    aggregate per task.
    """
    from sellerlens.functions.text import null_to_empty

    keyed = rows.select("row_id", null_to_empty("order_id").alias("order_id"), null_to_empty("status").alias("status"))
    per_order = keyed.groupBy("order_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("status").alias("statuses"),
        F.min_by("status", "row_id").alias("first_status"),
        F.max_by("status", "row_id").alias("last_status"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    return per_order.where(F.col("statuses") > 1)

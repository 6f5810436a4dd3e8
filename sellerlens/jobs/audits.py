"""Jobs that audit the landed sheets and the workbook folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import audits as A
from sellerlens.sources.tables import read_table


def duplicate_sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines pasted more than once: equal in every value except their position."""
    return A.duplicate_lines(read_table(spark, folder, "sale_rows"))


DUPLICATE_SHEET_LINES_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS copies, count(DISTINCT file_id) AS files
FROM sale_rows
GROUP BY order_id, date, sku, qty, amount, currency, customer_id, type, address, status
HAVING count(*) > 1
"""


def copied_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files whose Sales sheet repeats another file's exactly."""
    return A.copied_files(read_table(spark, folder, "sale_rows"), read_table(spark, folder, "workbooks"))


COPIED_WORKBOOKS_SQL = """
WITH r AS (
  SELECT file_id, order_id, date, sku, qty, amount, currency, customer_id, type, address, status, count(*) AS k
  FROM sale_rows GROUP BY ALL
), sig AS (
  SELECT file_id, sum(k) AS rows,
         string_agg(concat_ws('|', coalesce(order_id, '<n>'), coalesce(CAST(date AS VARCHAR), '<n>'),
                    coalesce(sku, '<n>'), coalesce(CAST(qty AS VARCHAR), '<n>'), coalesce(CAST(amount AS VARCHAR), '<n>'),
                    coalesce(currency, '<n>'), coalesce(CAST(customer_id AS VARCHAR), '<n>'), coalesce(type, '<n>'),
                    coalesce(address, '<n>'), coalesce(status, '<n>')), '#'
                    ORDER BY order_id, date, sku, qty, amount, currency, customer_id, type, address, status) AS s
  FROM r GROUP BY file_id
), g AS (
  SELECT sig.file_id, sig.rows, sig.s, w.exported_at,
         row_number() OVER (PARTITION BY sig.s ORDER BY w.exported_at, sig.file_id) AS pos,
         first_value(sig.file_id) OVER (PARTITION BY sig.s ORDER BY w.exported_at, sig.file_id) AS original_file_id
  FROM sig JOIN workbooks w ON sig.file_id = w.file_id
)
SELECT file_id, original_file_id, rows FROM g WHERE pos > 1
"""


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows that arrived in a later workbook than the one that should have held them."""
    rows = read_table(spark, folder, "sale_rows")
    books = read_table(spark, folder, "workbooks")
    return A.late_sale_rows(rows, books, A.copied_files(rows, books))


def workbooks_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files in the folder whose sheets have not been landed yet."""
    books = read_table(spark, folder, "workbooks").select("file_id", "path", "shop", "exported_at")
    return A.files_to_load(books, read_table(spark, folder, "sale_rows"), read_table(spark, folder, "product_sheet"))


WORKBOOKS_TO_LOAD_SQL = """
SELECT file_id, path, shop, exported_at FROM workbooks
WHERE file_id NOT IN (SELECT file_id FROM sale_rows) AND file_id NOT IN (SELECT file_id FROM product_sheet)
"""


LATE_ROWS_SQL = COPIED_WORKBOOKS_SQL.replace(
    "SELECT file_id, original_file_id, rows FROM g WHERE pos > 1",
    """, copies AS (SELECT file_id FROM g WHERE pos > 1
), books AS (
  SELECT file_id, exported_at,
         max(exported_at) OVER (PARTITION BY shop ORDER BY exported_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous_exported_at
  FROM workbooks WHERE file_id NOT IN (SELECT file_id FROM copies)
)
SELECT s.row_id, s.order_id, s.date, b.exported_at, b.previous_exported_at,
       CAST(floor(date_diff('microsecond', s.date, b.previous_exported_at) / 86400000000.0) AS BIGINT) AS days_late
FROM sale_rows s JOIN books b ON s.file_id = b.file_id
WHERE s.date IS NOT NULL AND b.previous_exported_at IS NOT NULL AND s.date < b.previous_exported_at""",
)


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status changed between the exports that carried them."""
    return A.status_changes(read_table(spark, folder, "sale_rows"))


ORDER_STATUS_CHANGES_SQL = """
WITH s AS (SELECT row_id, coalesce(order_id, '') AS order_id, coalesce(status, '') AS status FROM sale_rows)
SELECT order_id, count(*) AS rows, count(DISTINCT status) AS statuses,
       arg_min(status, row_id) AS first_status, arg_max(status, row_id) AS last_status,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM s GROUP BY order_id HAVING count(DISTINCT status) > 1
"""

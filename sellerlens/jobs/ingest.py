"""Jobs that decode incoming workbooks and merge them into the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.plans import loading as L
from sellerlens.sources import cells as X
from sellerlens.sources import xlsx
from sellerlens.sources.tables import read_table


def read_sales_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sale rows decoded from the raw cells of incoming workbooks."""
    return X.decode_sales_cells(read_table(spark, folder, "sheet_cells"), read_table(spark, folder, "workbooks"))


def read_product_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product rows decoded from the raw cells of incoming workbooks."""
    return X.decode_product_cells(read_table(spark, folder, "sheet_cells"))


_GATHER = """
WITH c AS (SELECT DISTINCT * FROM sheet_cells WHERE sheet = '{sheet}'),
h AS (SELECT file_id, col_num, value AS header FROM c WHERE row_num = 1),
d AS (
  SELECT c.file_id, c.row_num, h.header, c.cell_type, c.value
  FROM c LEFT JOIN h ON c.file_id = h.file_id AND c.col_num = h.col_num WHERE c.row_num >= 2
), r AS (
  SELECT file_id, row_num, {fields} FROM d GROUP BY file_id, row_num
)"""


def _field(header: str, name: str) -> str:
    return (
        f"max(CASE WHEN header = '{header}' THEN value END) AS {name}, "
        f"max(CASE WHEN header = '{header}' THEN cell_type END) AS {name}_t"
    )


READ_SALES_CELLS_SQL = (
    _GATHER.format(sheet="Sales", fields=", ".join(_field(h, n) for h, n in X.SALES_HEADERS.items()))
    + """
SELECT r.file_id, CAST(r.row_num AS INTEGER) AS sheet_row, order_id,
       CASE WHEN date_t = 'n' AND TRY_CAST(date AS DECIMAL(38, 12)) IS NOT NULL THEN
              (CASE WHEN w.date1904 THEN TIMESTAMP '1904-01-01 00:00:00' ELSE TIMESTAMP '1899-12-30 00:00:00' END)
              + to_seconds(CAST(round(TRY_CAST(date AS DECIMAL(38, 12)) * 86400) AS BIGINT))
            WHEN date_t IN ('s', 'inlineStr') AND regexp_matches(date, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
              THEN TRY_CAST(date AS TIMESTAMP) END AS date,
       sku,
       CASE WHEN qty_t = 'n' THEN CAST(TRY_CAST(qty AS DECIMAL(38, 10)) AS BIGINT) END AS qty,
       CASE WHEN amount_t = 'n' THEN TRY_CAST(amount AS DOUBLE) END AS amount,
       currency,
       CASE WHEN customer_id_t = 'n' THEN CAST(TRY_CAST(customer_id AS DECIMAL(38, 10)) AS BIGINT) END AS customer_id,
       type, address, status
FROM r LEFT JOIN workbooks w ON r.file_id = w.file_id
"""
)

READ_PRODUCT_CELLS_SQL = (
    _GATHER.format(sheet="Product", fields=", ".join(_field(h, n) for h, n in X.PRODUCT_HEADERS.items()))
    + """
SELECT file_id, CAST(row_num AS INTEGER) AS sheet_row, sku_code, design_no, category, color, size,
       CASE WHEN stock_t = 'n' THEN CAST(TRY_CAST(stock AS DECIMAL(38, 10)) AS BIGINT) END AS stock
FROM r
"""
)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """All cells of all sheets of the workbook files, typed; files that can't be read are reported."""
    cells, unreadable = xlsx.read_files(read_table(spark, folder, "workbook_files"))
    xlsx.report_unreadable(unreadable)
    return xlsx.typed_cells(cells)


def load_workbook_folder(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write the six report tables from the workbook files; rows written and further columns per table.

    Without a `database` the tables go to a new one in the work folder.
    """
    return L.load_workbook_files(read_table(spark, folder, "workbook_files"), database or L.work_database(spark, "workbooks"))


def unreadable_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of incoming workbooks whose value would be lost on loading, for the shop to correct."""
    return X.unreadable_cells(read_table(spark, folder, "sheet_cells"), read_table(spark, folder, "workbooks"))

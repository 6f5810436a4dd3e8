"""Decoding workbook sheets from their raw cells.

A workbook sheet arrives as one row per non-empty cell: file, sheet, row
and column number, the cell type (`s` shared text, `inlineStr` text, `n`
number, `e` error, `b` boolean), the number format and the raw text. Row 1
holds the headers; columns are matched by header text, so the column order
of a file and any extra columns do not matter.

The decode is two shuffles: header cells are joined to data cells on
(file, column), and the cells of one sheet row are gathered with a
group-by on (file, row), which holds at most one entry per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.functions.text import quoted

# Sales-sheet headers and the column each one fills.
SALES_HEADERS = {
    "Order ID": "order_id",
    "Date": "date",
    "SKU": "sku",
    "Qty": "qty",
    "Amount": "amount",
    "currency": "currency",
    "Customer ID": "customer_id",
    "Type": "type",
    "Address": "address",
    "Status": "status",
}

# Product-sheet headers and the column each one fills.
PRODUCT_HEADERS = {
    "SKU Code": "sku_code",
    "Design No.": "design_no",
    "Category": "category",
    "Color": "color",
    "Size": "size",
    "Stock": "stock",
}

SALES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("sku_code", T.StringType()),
        T.StructField("design_no", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("stock", T.LongType()),
    ]
)

# Serial day numbers count from these dates (the 1900 system's day 0 is
# 1899-12-30 because of its phantom 29 February 1900).
EPOCH_1900 = "1899-12-30 00:00:00"
EPOCH_1904 = "1904-01-01 00:00:00"

_TEXT_DATE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _ntz(text: str) -> Column:
    return F.to_timestamp_ntz(F.lit(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def _is_number(cell: Column) -> Column:
    return cell["cell_type"] == "n"


def _text(cell: Column) -> Column:
    return cell["value"]


def _integer(cell: Column) -> Column:
    return F.when(_is_number(cell), cell["value"].try_cast("decimal(38,10)").cast("long"))


def _double(cell: Column) -> Column:
    return F.when(_is_number(cell), cell["value"].try_cast("double"))


def serial_date(value: Column, date1904: Column) -> Column:
    """The moment that a serial day count stands for, rounded to the second; null if the text is no number."""
    seconds = F.round(value.try_cast("decimal(38,12)") * F.lit(86400), 0).cast("long")
    epoch = F.when(F.coalesce(date1904, F.lit(False)), _ntz(EPOCH_1904)).otherwise(_ntz(EPOCH_1900))
    return F.timestamp_add("SECOND", seconds, epoch)


def _date(cell: Column, date1904: Column) -> Column:
    """A serial day count (rounded to the second) or a 'yyyy-MM-dd HH:mm:ss' text."""
    from_serial = serial_date(cell["value"], date1904)
    is_text = cell["cell_type"].isin("s", "inlineStr") & cell["value"].rlike(_TEXT_DATE)
    return (
        F.when(_is_number(cell) & from_serial.isNotNull(), from_serial)
        .when(is_text, cell["value"].try_cast("timestamp_ntz"))
    )


def gather_rows(cells: DataFrame, sheet: str, headers: dict[str, str]) -> DataFrame:
    """One row per (file_id, row_num >= 2) of `sheet`, each field a (cell_type, value) struct."""
    spark = cells.sparkSession
    sheet_cells = cells.where(F.col("sheet") == sheet)
    mapping = spark.createDataFrame(list(headers.items()), "header string, field string")
    header_cells = (
        sheet_cells.where(F.col("row_num") == 1)
        .select("file_id", "col_num", F.col("value").alias("header"))
        .join(F.broadcast(mapping), "header", "inner")
        .select("file_id", "col_num", "field")
    )
    data = sheet_cells.where(F.col("row_num") >= 2).join(header_cells, ["file_id", "col_num"], "left")
    cell = F.struct("cell_type", "value")
    return data.groupBy("file_id", "row_num").agg(
        *[F.max(F.when(F.col("field") == name, cell)).alias(name) for name in headers.values()]
    )


def further_headers(cells: DataFrame, sheet: str, known: dict[str, str], as_written: bool = False) -> dict[str, str]:
    """Headers of `sheet` that fill no known column, and a column name for each: "Gift No." gives gift_no.

    With `as_written` the header itself is the name. Of several headers with the same name (upper or
    lower case) the first in order of text counts; one whose name is already a column of the result is left out.
    """
    taken = [*known.values(), "file_id", "sheet_row", "row_id", "row_num", "exported_at", "date1904"]
    name = F.lower(F.regexp_replace(F.regexp_replace("value", r"[^\p{L}\p{N}]+", "_"), "^_|_$", ""))
    shown = F.col("value") if as_written else name
    found = (
        cells.where((F.col("sheet") == sheet) & (F.col("row_num") == 1) & ~F.col("value").isin(list(known)))
        .select("value", shown.alias("name")).where((F.trim("name") != "") & ~F.lower("name").isin(taken))
        .groupBy(F.lower("name")).agg(F.min(F.struct("value", "name")).alias("header")).orderBy("header")
    )
    return {r.value: r.name for r in found.select("header.*").collect()}


def decode_sales_cells(cells: DataFrame, workbooks: DataFrame, further: dict[str, str] | None = None) -> DataFrame:
    """Typed sale rows from Sales-sheet cells, columns matched by header text.

    Text columns keep the cell text as written (numbers stay digits, with no
    added '.0'); date is a serial day count from 1899-12-30, or 1904-01-01
    for 1904-dated workbooks, rounded to the second, or a text timestamp;
    qty and customer_id are integer values of number cells, amount a double;
    anything else is null. Columns of `further` (header: name) follow as text.
    """
    further = further or {}
    rows = gather_rows(cells, "Sales", SALES_HEADERS | further)
    rows = rows.join(workbooks.select("file_id", "date1904"), "file_id", "left")
    out = rows.select(
        F.col("file_id").cast("long"),
        F.col("row_num").cast("int").alias("sheet_row"),
        _text(F.col("order_id")).alias("order_id"),
        _date(F.col("date"), F.col("date1904")).alias("date"),
        _text(F.col("sku")).alias("sku"),
        _integer(F.col("qty")).alias("qty"),
        _double(F.col("amount")).alias("amount"),
        _text(F.col("currency")).alias("currency"),
        _integer(F.col("customer_id")).alias("customer_id"),
        _text(F.col("type")).alias("type"),
        _text(F.col("address")).alias("address"),
        _text(F.col("status")).alias("status"),
        *[_text(F.col(quoted(c))).alias(c) for c in further.values()],
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields], *map(quoted, further.values()))


def decode_product_cells(cells: DataFrame, further: dict[str, str] | None = None) -> DataFrame:
    """Typed product rows from Product-sheet cells; stock is the integer of a number cell.

    Columns of `further` (header: name) follow as text.
    """
    further = further or {}
    rows = gather_rows(cells, "Product", PRODUCT_HEADERS | further)
    out = rows.select(
        F.col("file_id").cast("long"),
        F.col("row_num").cast("int").alias("sheet_row"),
        *[_text(F.col(c)).alias(c) for c in ("sku_code", "design_no", "category", "color", "size")],
        _integer(F.col("stock")).alias("stock"),
        *[_text(F.col(quoted(c))).alias(c) for c in further.values()],
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCT_SCHEMA.fields], *map(quoted, further.values()))


def unreadable_cells(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Cells whose value the typed sheets lose: (file_id, sheet, row_num, col_num, header, value).

    These are dates, quantities, amounts, customer IDs and stocks that exist in the sheet but that
    `decode_sales_cells` and `decode_product_cells` turn into null, by the same rules.
    """
    headers = cells.where(F.col("row_num") == 1).select("file_id", "sheet", "col_num", F.col("value").alias("header"))
    cell = F.struct("cell_type", "value")
    integers = ((F.col("sheet") == "Sales") & F.col("header").isin("Qty", "Customer ID")) | ((F.col("sheet") == "Product") & (F.col("header") == "Stock"))
    lost = (
        F.when(integers, _integer(cell).isNull())
        .when((F.col("sheet") == "Sales") & (F.col("header") == "Amount"), _double(cell).isNull())
        .when((F.col("sheet") == "Sales") & (F.col("header") == "Date"), _date(cell, F.col("date1904")).isNull())
    )
    return (
        cells.where(F.col("row_num") >= 2).join(headers, ["file_id", "sheet", "col_num"])
        .join(workbooks.select("file_id", "date1904"), "file_id", "left").where(lost)
        .select("file_id", "sheet", "row_num", "col_num", "header", "value")
    )

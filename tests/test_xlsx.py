"""Workbook files read in parallel into cells, then decoded by header text."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from sellerlens.plans import loading as L
from sellerlens.sources import cells as X
from sellerlens.sources.xlsx import read_files, read_workbooks, report_unreadable, typed_cells

SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    s = ""
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows: list[list], strings: list[str]) -> str:
    xml = []
    for r, row in enumerate(rows, start=1):
        cs = []
        for c, v in enumerate(row, start=1):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, tuple) and v[0] == "date":
                cs.append(f'<c r="{ref}" s="1"><v>{v[1]}</v></c>')
            elif isinstance(v, tuple) and v[0] == "inline":
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v[1]}</t></is></c>')
            elif isinstance(v, tuple) and v[0] == "error":
                cs.append(f'<c r="{ref}" t="e"><v>{v[1]}</v></c>')
            elif isinstance(v, (int, float)):
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                strings.append(v)
                cs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        xml.append(f'<row r="{r}">{"".join(cs)}</row>')
    return f'<worksheet {SHEET_NS}><sheetData>{"".join(xml)}</sheetData></worksheet>'


def _write_workbook(path: str, sales: list[list], date1904: bool = False, products: list[list] | None = None) -> None:
    """A minimal .xlsx with a Sales and perhaps a Product sheet; made-up rows for the test."""
    strings: list[str] = []
    sheets = {"Sales": sales} | ({"Product": products} if products else {})
    parts = [_sheet_xml(rows, strings) for rows in sheets.values()]
    with zipfile.ZipFile(path, "w") as z:
        named = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {SHEET_NS} {REL_NS}><workbookPr date1904="{1 if date1904 else 0}"/><sheets>{named}</sheets></workbook>',
        )
        targets = "".join(
            f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(parts) + 1))
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{targets}</Relationships>',
        )
        # Every text carries a reading aid, as Japanese workbooks have; it is not part of the text.
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst {SHEET_NS}>' + "".join(f'<si><t>{s}</t><rPh sb="0" eb="1"><t>aid</t></rPh></si>' for s in strings) + "</sst>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {SHEET_NS}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        for i, part in enumerate(parts, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", part)


def test_read_and_decode_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="sellerlens-xlsx-")
    header = ["Date", "Order ID", "Qty", "Amount", "Customer ID", "SKU", "Seller Note", "Status"]
    _write_workbook(
        os.path.join(folder, "a.xlsx"),
        [
            header,
            [("date", "45293.5"), 500000000001, 2, 199000, 200000001, "TP1-S", ("inline", "call first"), "Shipped"],
            ["2024-01-09 10:11:12", "500000000002", "x", ("error", "#N/A"), 200000002, "tp1-m ", None, None],
        ],
    )
    _write_workbook(os.path.join(folder, "b.xlsx"), [header, [("date", "43831.0"), 7, 1, 5, 3, "S", None, "Pending"]], date1904=True)
    cells, flags = read_workbooks(spark, os.path.join(folder, "*.xlsx"))
    books = flags.withColumn("file_id", F.when(F.col("path").endswith("a.xlsx"), 1).otherwise(2).cast("long"))
    keyed = cells.join(books.select("path", "file_id"), "path").drop("path")
    rows = {(r.file_id, r.sheet_row): r for r in X.decode_sales_cells(keyed, books).collect()}
    a1, a2, b1 = rows[(1, 2)], rows[(1, 3)], rows[(2, 2)]
    assert a1.date == dt.datetime(2024, 1, 2, 12, 0, 0)
    assert (a1.order_id, a1.qty, a1.amount, a1.customer_id, a1.sku, a1.status) == (
        "500000000001", 2, 199000.0, 200000001, "TP1-S", "Shipped")
    assert a2.date == dt.datetime(2024, 1, 9, 10, 11, 12)
    assert (a2.order_id, a2.qty, a2.amount, a2.sku, a2.status) == ("500000000002", None, None, "tp1-m ", None)
    # 43831 days after 1904-01-01.
    assert b1.date == dt.datetime(2024, 1, 2)
    assert len(rows) == 3


def test_workbooks_to_report_tables_twice(spark):
    folder = tempfile.mkdtemp(prefix="sellerlens-xlsx-")
    header = ["Order ID", "Date", "SKU", "Qty", "Amount", "currency", "Customer ID", "Type", "Address", "Status", "Gift No."]
    place = "1 Street, City, State, Country"
    first = [
        header,
        ["o1", ("date", "45200.5"), "D1-RED-S", 2, 10.5, "VND", 1, "New", place, "Shipped", "g7"],
        ["o2", ("date", "45261.0"), "D1-RED-S", 1, 20, None, 2, "New", place, "Pending", None],
    ]
    second = [header, ["o1", ("date", "45290.0"), "D1-RED-S", 5, 10.5, "VND", 1, "New", place, "Cancelled", "g8"]]
    products = [["SKU Code", "Design No.", "Category", "Color", "Size", "Stock"], ["D1-RED-S", "D1", "Top", "RED", "S", 4]]
    for name, sales, time in (("b.xlsx", first, 1_700_000_000), ("a.xlsx", second, 1_700_100_000)):
        path = os.path.join(folder, name)
        _write_workbook(path, sales, products=products if name == "b.xlsx" else None)
        os.utime(path, (time, time))
    database = L.work_database(spark, "workbooks")
    clusters = spark.createDataFrame([(1, -1), (2, -1)], "customer_id long, cluster int")
    for _ in range(2):
        written = {r.table_name: r.rows for r in L.load_workbooks(spark, os.path.join(folder, "*.xlsx"), database, clusters).collect()}
        assert written == {"customer": 2, "products": 1, "sales": 2, "stock_fns": 1, "sku_analysis_xyz": 1, "dim_TypeOfStatus": 12}
        sales = {r.order_id: r for r in spark.table(f"`{database}`.sales").collect()}
        assert (sales["o1"].qty, sales["o1"].status, sales["o1"].gift_no, sales["o1"].row_id) == (5, "Cancelled", "g8", 2)
        assert (sales["o2"].currency, sales["o2"].gift_no, sales["o2"].row_id) == ("VND", "", 1)
        assert spark.table(f"`{database}`.stock_fns").count() == 1


def _content(sales: list[list], products: list[list] | None = None, date1904: bool = False) -> bytes:
    path = os.path.join(tempfile.mkdtemp(prefix="sellerlens-xlsx-"), "file.xlsx")
    _write_workbook(path, sales, date1904, products)
    with open(path, "rb") as f:
        return f.read()


def test_typed_cells_and_broken_files(spark, caplog):
    """Made-up sheets; one file is cut off, one is no workbook at all."""
    whole = _content([["Date", " x "], [("date", "45293.500005"), 2.50], [("inline", "45293"), ("error", "#N/A")]])
    files = spark.createDataFrame(
        [(1, whole), (2, whole[: len(whole) // 2]), (3, b"no workbook"), (4, _content([[("date", "1")]], date1904=True))],
        "file_id long, content binary")
    cells, unreadable = read_files(files)
    got = {(r.file_id, r.row_num, r.col_num): (r.sheet, r.kind, r.value) for r in typed_cells(cells).collect()}
    assert got == {
        (1, 1, 1): ("Sales", "text", "Date"), (1, 1, 2): ("Sales", "text", " x "),
        (1, 2, 1): ("Sales", "date", "2024-01-02 12:00:00"), (1, 2, 2): ("Sales", "number", "2.5"),
        (1, 3, 1): ("Sales", "text", "45293"), (1, 3, 2): ("Sales", "error", "#N/A"),
        (4, 1, 1): ("Sales", "date", "1904-01-02 00:00:00"),
    }
    assert report_unreadable(unreadable) == 2
    assert [r.getMessage().split()[2] for r in caplog.records if "can't be read" in r.getMessage()] == ["2", "3"]


def test_formats_that_show_dates(spark):
    formats = {"General": 0, "0.00": 0, '#,##0 "days"': 0, "[Red]0.0": 0, "[$-409]0": 0, "0.00E+00": 0, "@": 0, "0;yy": 0,
               "yyyy-mm-dd": 1, "[h]:mm": 1, "d-mmm": 1, "mm:ss": 1, "[$-409]h AM/PM": 1}
    cells = spark.createDataFrame([(1, "S", 1, i, "n", f, "2", False) for i, f in enumerate(formats)],
                                  "file_id long, sheet string, row_num int, col_num int, cell_type string, number_format string, value string, date1904 boolean")
    kinds = {r.col_num: r.kind for r in typed_cells(cells).collect()}
    assert [kinds[i] == "date" for i in range(len(formats))] == [bool(v) for v in formats.values()]


def test_further_columns_of_both_sheets_are_stored(spark):
    sales = ["Order ID", "Date", "SKU", "Qty", "Amount", "currency", "Customer ID", "Type", "Address", "Status"]
    line = ["o1", ("date", "45200.5"), "D1-RED-S", 2, 10.5, "VND", 1, "New", "Street, City, State, Country", "Shipped"]
    product = ["SKU Code", "Design No.", "Category", "Color", "Size", "Stock"]
    shirt = ["D1-RED-S", "D1", "Top", "RED", "S", 4]
    first = (1, dt.datetime(2024, 1, 1), _content([sales, line], [[*product, "Price"], [*shirt, 9.5]]))
    second = (2, dt.datetime(2024, 1, 2), _content([[*sales, "Gift No."], [*line, "g7"]], [product, shirt]))
    database = L.work_database(spark, "workbooks")
    clusters = spark.createDataFrame([(1, -1)], "customer_id long, cluster int")
    for files, extra in (([first], []), ([second, first], ["Gift No."]), ([second, first, (3, dt.datetime(2024, 1, 3), b"broken")], ["Gift No."])):
        table = spark.createDataFrame(files, "file_id long, exported_at timestamp_ntz, content binary")
        got = {r.table_name: (r.rows, r.extra_columns) for r in L.load_workbook_files(table, database, clusters).collect()}
        assert got["sales"] == (1, extra) and got["products"] == got["stock_fns"] == (len(files[:2]), ["Price"]) and got["customer"] == (1, [])
    stored = spark.table(f"`{database}`.stock_fns").orderBy("row_id").collect()
    assert [r["Price"] for r in stored] == ["9.5", ""]
    assert "Gift No." in spark.table(f"`{database}`.sales").columns


def test_many_workbooks_are_decoded_by_many_tasks(spark):
    """The contents are made up for this test and can't be read; each is still reported."""
    files = spark.createDataFrame([(i, bytearray(b"no workbook")) for i in range(20)], "file_id long, content binary").coalesce(1)
    cells, unreadable = read_files(files)
    assert unreadable.rdd.getNumPartitions() == 5
    assert cells.count() == 0 and unreadable.count() == 20

"""Conversion of amounts and the list of cells that loading would lose, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from sellerlens.operators.currencies import converted_amounts, report_missing_rates
from sellerlens.sources.cells import unreadable_cells

D = dt.date
T = dt.datetime


def test_amounts_take_the_latest_earlier_rate(spark):
    rates = spark.createDataFrame(
        [(1, "USD", D(2023, 1, 2), 10.0), (2, "usd ", D(2023, 1, 2), 20.0), (3, "USD", D(2023, 1, 2), None), (4, "USD", D(2023, 1, 5), 30.0),
         (5, "USD", D(2023, 1, 6), 0.0), (6, "THB", D(2023, 1, 1), float("inf")), (7, "SGD", D(2024, 1, 1), 5.0)],
        "rate_id long, currency string, date date, rate double")
    rows = [  # file 1 names one currency, file 2 two
        (1, 1, T(2023, 1, 4, 23, 59), 2.0, " usd"), (2, 1, T(2023, 1, 5), 2.0, None), (3, 1, T(2023, 1, 1), 2.0, "\t"), (4, 1, T(2023, 3, 1), None, ""),
        (5, 2, None, 7.0, "VND"), (6, 2, T(2023, 1, 9), 1.0, "THB"), (7, 2, T(2023, 1, 9), 1.0, " "), (8, 2, None, 1.0, "USD"), (9, 3, T(2023, 1, 9), 1.0, "SGD")]
    sales = spark.createDataFrame([("s", *r) for r in rows], "source string, row_id long, file_id long, date timestamp_ntz, amount double, currency string")
    converted = converted_amounts(sales, rates)
    assert {r.row_id: (r.currency, r.rate, r.amount) for r in converted.collect()} == {
        1: ("USD", 20.0, 40.0), 2: ("USD", 30.0, 60.0), 3: ("USD", None, None), 4: ("USD", 30.0, None), 5: ("VND", 1.0, 7.0),
        6: ("THB", None, None), 7: (None, None, None), 8: ("USD", None, None), 9: ("SGD", None, None)}
    assert report_missing_rates(converted, sales) == 5


def test_cells_that_loading_would_lose(spark):
    """Made-up cells: row 2 is readable, row 3 is not, and the header of the last column is unknown."""
    sheets = {
        "Sales": {"Date": [("s", "2024-01-08 10:00:00"), ("s", "8 January")], "Qty": [("n", "2"), ("s", "2")], "Amount": [("n", "2.5"), ("e", "#N/A")],
                  "Customer ID": [("n", "7"), ("inlineStr", "x")], "SKU": [("n", "7"), ("e", "#N/A")], "Stock": [("s", "x"), ("s", "x")]},
        "Product": {"Stock": [("n", "4"), ("b", "1")], "Date": [("s", "x"), ("s", "x")]},
    }
    cells = [(1, sheet, 1, c, "s", None, header) for sheet, columns in sheets.items() for c, header in enumerate(columns)]
    cells += [(1, sheet, r, c, kind, None, value) for sheet, columns in sheets.items() for c, held in enumerate(columns.values())
              for r, (kind, value) in enumerate(held, start=2)]
    found = unreadable_cells(
        spark.createDataFrame(cells, "file_id long, sheet string, row_num int, col_num int, cell_type string, number_format string, value string"),
        spark.createDataFrame([(1, False)], "file_id long, date1904 boolean"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "Product", 3, 0, "Stock", "1"), (1, "Sales", 3, 0, "Date", "8 January"), (1, "Sales", 3, 1, "Qty", "2"),
        (1, "Sales", 3, 2, "Amount", "#N/A"), (1, "Sales", 3, 3, "Customer ID", "x")]

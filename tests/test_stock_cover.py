"""Days of stock left, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from sellerlens.operators.inventory import stock_cover


def test_stock_lasts_at_the_recent_pace(spark):
    products = spark.createDataFrame(
        [(1, "a1", 5), (2, " A1 ", 30), (3, "B2", -4), (4, "C3", None), (5, "D4", 7), (6, " ", 1)], "row_id long, sku_code string, stock long")
    start, end = dt.datetime(2023, 10, 3), dt.datetime(2024, 1, 1)
    sales = spark.createDataFrame(
        [("A1", start, 40), ("a1 ", dt.datetime(2023, 12, 31), 5), ("A1", end, 9), ("A1", start - dt.timedelta(seconds=1), 9), ("B2", start, 2),
         ("C3", start, 1), ("Z9", start, 1), ("A1", start, None)], "sku string, date timestamp_ntz, qty long")
    assert {r.sku: (r.stock, r.sold_90d, r.cover_days) for r in stock_cover(products, sales).collect()} == {
        "A1": (30, 45, 60.0), "B2": (-4, 2, 0.0), "C3": (None, 1, None), "D4": (7, 0, None)}

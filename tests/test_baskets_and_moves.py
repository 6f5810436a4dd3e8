"""SKUs of the same order and moves between segments, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from sellerlens.operators.baskets import bought_together
from sellerlens.operators.movements import rfm_at, segment_moves


def test_lift_of_four_orders(spark):
    rows = [("1", "a "), ("1", "B"), ("1", "A"), ("2", "A"), ("2", "B"), ("2", "c"), ("3", "C"), ("4", "A"), (" ", "A"), (None, "B"), ("4", " "), ("4", None)]
    got = {(r.sku_a, r.sku_b): r for r in bought_together(spark.createDataFrame(rows, "order_id string, sku string")).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C")}
    pair = got["A", "B"]
    assert (pair.orders, pair.orders_a, pair.orders_b) == (2, 3, 2) and abs(pair.lift - 4 / 3) < 1e-12


@pytest.mark.parametrize("together", [1, 3, 200])
def test_large_orders_are_paired_in_parts(spark, together):
    skus = [f"S{i:02d}" for i in range(25)]
    sales = spark.createDataFrame([("big", s) for s in skus] + [("two", s) for s in skus[:2]], "order_id string, sku string")
    got = {(r.sku_a, r.sku_b): r.orders for r in bought_together(sales, together).collect()}
    assert got == {pair: 1 + (pair == ("S00", "S01")) for pair in combinations(skus, 2)}


def test_only_rows_before_a_time_count(spark):
    t = dt.datetime
    rows = [(1, "o", t(2023, 1, 31, 23), 0.1), (1, "o", t(2023, 2, 1), 0.2), (1, None, t(2023, 2, 2), None), (2, "p", t(2023, 2, 1), None),
            (3, "q", t(2023, 3, 1), 5.0), (None, "r", t(2023, 1, 1), 1.0), (4, "s", None, 1.0)]
    sales = spark.createDataFrame(rows, "customer_id long, order_id string, date timestamp_ntz, amount double")
    times = ["2023-02-01", "2023-03-01"]
    got = {(str(r.as_of), r.customer_id): (r.recency, r.frequency, float(r.monetary)) for r in rfm_at(sales, times).collect()}
    assert got == {("2023-02-01", 1): (0, 1, 0.1), ("2023-03-01", 1): (27, 2, 0.3), ("2023-03-01", 2): (28, 1, 0.0)}
    moves = segment_moves(sales, times).collect()
    assert sorted((str(r.as_of), r.from_segment is None, r.customers) for r in moves) == [
        ("2023-02-01", True, 1), ("2023-03-01", False, 1), ("2023-03-01", True, 1)]

"""Reloads with new columns, exports at the same moment, and means that tie on fractional amounts."""

from __future__ import annotations

import datetime as dt

from sellerlens.operators import audits, customers
from sellerlens.plans import loading as L
from sellerlens.sinks import storage as S


def test_reload_takes_new_columns_in_order(spark):
    table = f"`{L.work_database(spark, 'columns')}`.`months`"
    S.overwrite_table(spark.createDataFrame([("a", 1.0, 2.0)], "sku string, m01 double, m02 double"), table)
    S.overwrite_table(spark.createDataFrame([("a", 1.0, 2.0, 3.0)], "sku string, m01 double, m02 double, m03 double"), table)
    assert spark.table(table).columns == ["sku", "m01", "m02", "m03"]
    assert [tuple(r) for r in spark.table(table).collect()] == [("a", 1.0, 2.0, 3.0)]


def test_rows_are_late_only_after_an_earlier_export(spark):
    day = lambda n: dt.datetime(2023, 1, n)
    books = spark.createDataFrame(
        [(1, "s", day(1)), (2, "s", day(10)), (3, "s", day(10))], "file_id long, shop string, exported_at timestamp_ntz")
    rows = spark.createDataFrame(
        [(1, "a", day(5), 3), (2, "b", dt.datetime(2022, 12, 30), 3)], "row_id long, order_id string, date timestamp_ntz, file_id long")
    late = audits.late_sale_rows(rows, books, books.limit(0)).collect()
    assert [(r.row_id, r.previous_exported_at, r.days_late) for r in late] == [(2, day(1), 2)]


def test_equal_fractional_means_tie(spark):
    rows = [(i, 0 if i < 3 else 1, 10, 1, 0.1) for i in range(10)]
    frame = spark.createDataFrame(rows, "customer_id long, cluster int, recency long, frequency long, monetary double")
    labels = customers.describe_clusters(customers.cluster_profile(frame)).collect()
    assert len(labels) == 2 and not any(r.recent or r.frequent or r.high_spend for r in labels)

"""Storage round trips: types, creation, appends by name, atomic overwrites and upserts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerlens.plans import loading as L
from sellerlens.sinks import storage as S


@pytest.fixture()
def db(spark):
    return L.work_database(spark, "test")


def test_conform_types(spark):
    df = spark.createDataFrame(
        [(1, 2, 3.5, True, dt.datetime(2023, 1, 1), "x", 4294967295)],
        "a long, b int, c double, d boolean, e timestamp_ntz, f string, customer_id long",
    )
    out = S.conform_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "int", "int", "double", "boolean", "timestamp_ntz", "string", "bigint"
    ]
    assert out.first().customer_id == 4294967295


def test_conform_types_rejects_wide_ids_and_overflow(spark):
    bad_id = spark.createDataFrame([(4294967296,)], "customer_id long")
    with pytest.raises(Exception):
        S.conform_types(bad_id).collect()
    overflow = spark.createDataFrame([(2**40,)], "qty long")
    with pytest.raises(Exception):
        S.conform_types(overflow).collect()


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1, float("nan"), "nan"), (2, None, None), (3, 1.5, "x")], "row_id long, price double, note string")
    got = {r.row_id: (r.price, r.note) for r in S.nan_to_null(df).collect()}
    assert got == {1: (None, "nan"), 2: (None, None), 3: (1.5, "x")}


def test_ensure_table_creates_empty_and_never_alters(spark, db):
    table = f"`{db}`.`t`"
    empty = spark.createDataFrame([], "a long, b string")
    assert S.ensure_table(empty, table) is True
    assert spark.table(table).count() == 0
    other = spark.createDataFrame([(1, 2.0, "z")], "x long, y double, z string")
    assert S.ensure_table(other, table) is False
    assert spark.table(table).columns == ["a", "b"]


def test_append_by_name_and_count(spark, db):
    table = f"`{db}`.`t`"
    S.ensure_table(spark.createDataFrame([], "a long, b string"), table)
    n = S.append_table(spark.createDataFrame([("x", 1), ("y", 2)], "b string, a long"), table)
    assert n == 2
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "x"), (2, "y")]
    S.append_table(spark.createDataFrame([("z", 3)], "b string, a long"), table)
    assert spark.table(table).count() == 3
    with pytest.raises(ValueError):
        S.append_table(spark.createDataFrame([(1,)], "a long"), table)


def test_overwrite_twice_keeps_one_copy(spark, db):
    table = f"`{db}`.`t`"
    df = spark.range(100).withColumn("v", F.col("id") * 2)
    assert S.overwrite_table(df, table) == 100
    assert S.overwrite_table(df, table, sort=True) == 100
    assert spark.table(table).count() == 100
    assert spark.table(table).agg(F.sum("v")).first()[0] == 9900


def test_sort_key_is_first_numeric(spark):
    assert S.sort_key(spark.createDataFrame([("a", 1, 2.0)], "s string, n long, d double")) == "n"
    assert S.sort_key(spark.createDataFrame([("a", "b")], "s string, t string")) == "s"


def test_merge_by_key_is_idempotent(spark, db):
    table = f"`{db}`.`cat`"
    a = spark.createDataFrame([("K1", 1, "old"), ("K2", 2, "x")], "sku string, seq long, v string")
    b = spark.createDataFrame([("K1", 5, "new"), ("K3", 3, "y")], "sku string, seq long, v string")
    S.merge_by_key(a, table, ["sku"], [F.col("seq").desc()])
    S.merge_by_key(b, table, ["sku"], [F.col("seq").desc()])
    first = sorted(tuple(r) for r in spark.table(table).collect())
    S.merge_by_key(b, table, ["sku"], [F.col("seq").desc()])
    assert sorted(tuple(r) for r in spark.table(table).collect()) == first
    assert first == [("K1", 5, "new"), ("K2", 2, "x"), ("K3", 3, "y")]


def test_land_workbooks_restarts_without_duplicates(spark, db):
    sales_t, products_t, loaded_t = f"`{db}`.`sale_rows`", f"`{db}`.`product_sheet`", f"`{db}`.`loaded`"
    sales0 = spark.createDataFrame([(0, 1, 2, "o1")], "row_id long, file_id long, sheet_row int, order_id string")
    products0 = spark.createDataFrame([(0, 1, 2, "A-S")], "row_id long, file_id long, sheet_row int, sku_code string")
    L.create_landing_table(sales0, sales_t)
    L.create_landing_table(products0, products_t)
    S.ensure_table(spark.createDataFrame([], "file_id long"), loaded_t)
    S.append_table(spark.createDataFrame([(1,)], "file_id long"), loaded_t)
    pending = spark.createDataFrame(
        [(1, "f1", dt.datetime(2023, 1, 1)), (2, "f2", dt.datetime(2023, 2, 1)), (3, "f3", dt.datetime(2023, 1, 15))],
        "file_id long, path string, exported_at timestamp_ntz",
    )
    new_sales = spark.createDataFrame([(2, 3, "o3"), (2, 2, "o2"), (3, 2, "o4")], "file_id long, sheet_row int, order_id string")
    new_products = spark.createDataFrame([(3, 2, "B-M")], "file_id long, sheet_row int, sku_code string")
    report = {r.file_id: (r.sales_rows, r.product_rows) for r in L.land_workbooks(pending, new_sales, new_products, sales_t, products_t, loaded_t).collect()}
    assert report == {2: (2, 0), 3: (1, 1)}
    rows = {r.order_id: r.row_id for r in spark.table(sales_t).collect()}
    # File 3 was exported before file 2, so its row comes first.
    assert rows == {"o1": 0, "o4": 1, "o2": 2, "o3": 3}
    again = L.land_workbooks(pending, new_sales, new_products, sales_t, products_t, loaded_t)
    assert again.count() == 0
    assert spark.table(sales_t).count() == 4 and spark.table(products_t).count() == 2


SALE_SCHEMA = (
    "row_id long, file_id long, sheet_row int, order_id string, date timestamp_ntz, sku string, qty long, "
    "amount double, currency string, customer_id long, type string, address string, status string"
)
PRODUCT_SCHEMA = (
    "row_id long, file_id long, sheet_row int, sku_code string, design_no string, category string, color string, "
    "size string, stock long, price double"
)


def _sheets(spark):
    d = dt.datetime
    # Made-up sheet rows: a repeated order, blanks, a lower-case SKU and a product without a SKU code.
    sales = spark.createDataFrame(
        [
            (0, 1, 2, "A", d(2023, 11, 5), "T1-S", 2, 10.0, "VND", 1, "Retail", "x, y, VN", "Shipped"),
            (1, 1, 3, "A", d(2023, 12, 5), "T1-M", 1, 5.0, " ", 1, "Retail", "x, y, VN", "Shipped"),
            (2, 1, 4, "B", d(2023, 12, 20), "t1-s", 3, 7.0, None, 2, None, None, None),
            (3, 2, 2, "C", None, "T2-L", None, None, "VND", None, "VIP", "VN", "Pending"),
        ],
        SALE_SCHEMA,
    )
    products = spark.createDataFrame(
        [
            (0, 1, 2, "T1-S", "T1", "Top", "Red", "S", 5, 1.0),
            (1, 1, 3, "T1-M", "T1", "", "Red", "m", None, float("nan")),
            (2, 1, 4, None, "T2", "Top", "Blue", "L", 2, None),
        ],
        PRODUCT_SCHEMA,
    )
    return sales, products


def test_load_all_tables_rerun_replaces_rows(spark, db):
    sales, products = _sheets(spark)
    clusters = spark.createDataFrame([(1, 0), (2, -1)], "customer_id long, cluster int")
    first = {r.table_name: r.rows for r in L.load_all_tables(sales, products, db, clusters).collect()}
    second = {r.table_name: r.rows for r in L.load_all_tables(sales, products, db, clusters).collect()}
    assert first == second
    assert set(first) == set(L.REPORT_TABLES)
    for name, rows in first.items():
        assert spark.table(f"`{db}`.`{name}`").count() == rows
    assert first["sales"] == 3 and first["products"] == 3 and first["dim_TypeOfStatus"] == 12
    assert spark.table(f"`{db}`.`products`").where(F.isnan("price")).count() == 0


def test_order_upsert_rerun_changes_nothing(spark, db):
    from sellerlens.plans import tables as P

    sales, _ = _sheets(spark)
    table = f"`{db}`.`sales`"
    columns = ["order_id", "file_id", "sheet_row", "date", "sku", "qty", "amount", "currency", "customer_id", "status"]
    S.overwrite_table(P.build_sales(sales).select(*columns), table)
    d = dt.datetime
    incoming = spark.createDataFrame(
        [
            (None, 3, 2, "A", d(2023, 12, 5), "T9", 9, 9.0, "", 1, None, None, "Delivered"),
            (None, 3, 3, "B", d(2023, 12, 21), "T1-S", 3, 7.0, "VND", 2, None, None, "Delivered"),
            (None, 3, 4, "D", d(2024, 1, 2), "T3", 1, 1.0, None, 4, None, None, "Pending"),
        ],
        SALE_SCHEMA,
    ).withColumn("arrival", L.arrival_order(1, F.lit(dt.datetime(2024, 1, 10)), F.col("file_id"), F.col("sheet_row")))
    L.upsert_orders(incoming, table, sales)
    once = sorted(map(tuple, spark.table(table).collect()))
    L.upsert_orders(incoming, table, sales)
    assert sorted(map(tuple, spark.table(table).collect())) == once
    got = {r.order_id: (r.file_id, r.sku, r.currency) for r in spark.table(table).collect()}
    # A keeps its landed row (same date, landed first); B takes the later incoming row; D is new and filled.
    assert got["A"] == (1, "T1-M", "VND") and got["B"] == (3, "T1-S", "VND") and got["D"] == (3, "T3", "VND")

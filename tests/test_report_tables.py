"""The jobs that write report tables: stored rows, reruns, logged reports and further columns."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from sellerlens.jobs import inventory
from sellerlens.operators.cleaning import recover_sku
from sellerlens.plans import loading as L


def test_demand_table_has_a_column_per_month(spark, small_folder):
    database = L.work_database(spark, "months")
    inventory.build_sku_xyz(spark, small_folder, database)
    columns = spark.table(f"`{database}`.sku_analysis_xyz").columns
    months = columns[1:-4]
    assert columns[0] == "sku" and columns[-4:] == ["std", "mean", "cv", "XYZ"]
    assert months and months == sorted(months)


def test_problems_are_logged(spark, caplog):
    products = spark.createDataFrame(
        [(1, "A-S", "d1", "Tops", "red"), (2, "A-S", "d1", "Tops", "blue"), (3, "", "d2", "Tops", "red")],
        "row_id long, sku_code string, design_no string, category string, color string",
    )
    sales = spark.createDataFrame([("VND",), ("USD",), (None,)], "currency string")
    with caplog.at_level(logging.INFO):
        found = L.report_product_problems(products)
        L.report_currencies(sales)
        assert L.report_removed_rows(sales, 2) == 1
    assert found == {"conflicting_designs": 1, "empty": 1, "repeated": 2}
    assert "1 designs have conflicting" in caplog.text and "removed 1 sale rows" in caplog.text
    assert any(r.levelno == logging.WARNING and "currenc" in r.getMessage() for r in caplog.records)


def test_load_keeps_further_sheet_columns_and_storage_types(spark, small_folder):
    sales = spark.read.parquet(f"{small_folder}/sale_rows.parquet").withColumn("voucher", F.lit("none"))
    products = spark.read.parquet(f"{small_folder}/product_sheet.parquet")
    clusters = sales.where("customer_id is not null").select("customer_id", F.lit(0).alias("cluster")).distinct()
    database = L.work_database(spark, "load")
    first = {r[0]: r[1] for r in L.load_all_tables(sales, products, database, clusters).collect()}
    assert {r[0]: r[1] for r in L.load_all_tables(sales, products, database, clusters).collect()} == first
    assert set(first) == {"customer", "products", "sales", "stock_fns", "sku_analysis_xyz", "dim_TypeOfStatus"}
    for name, rows in first.items():
        assert spark.table(f"`{database}`.`{name}`").count() == rows
    stored = dict(spark.table(f"`{database}`.sales").dtypes)
    assert stored["voucher"] == "string" and stored["qty"] == "int" and stored["row_id"] == "bigint"


def test_sku_recovery_counts_every_sku_for_the_empty_design(spark):
    products = spark.createDataFrame(
        [(1, "", ""), (2, None, "ab"), (3, "", "abcdef"), (4, "", "b")], "row_id long, sku_code string, design_no string")
    sold = ["ab-S", "ab-S", "xab-abM", "q", None]
    sales = spark.createDataFrame([(s,) for s in sold], "sku string")
    got = {r["design_no"]: (r["n_matches"], r["match"]) for r in recover_sku(products, sales).collect()}
    assert got == {"": (4, None), "ab": (2, None), "abcdef": (0, None), "b": (2, None)}

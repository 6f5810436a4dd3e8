"""Streams that stop and restart from their checkpoint end where a batch run ends."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sellerlens.operators import inventory as V
from sellerlens.plans import loading as L
from sellerlens.plans import tables as P
from sellerlens.session import new_work_folder
from sellerlens.streaming import upkeep as U

SCHEMA = (
    "row_id long, file_id long, sheet_row int, order_id string, date timestamp_ntz, sku string, qty long, "
    "amount double, currency string, customer_id long, type string, address string, status string"
)


def _rows():
    d = dt.datetime
    # Made-up sale lines: an order replaced by a later row, a tie, null keys and dates, blank currencies.
    return [
        (0, 1, 2, "A", d(2023, 1, 5), "S1", 2, 10.0, "VND", 1, "Retail", "x", "Pending"),
        (1, 1, 3, "B", d(2023, 1, 6), "S2", 1, 5.0, " ", 2, "VIP", "y", "Pending"),
        (2, 1, 4, None, None, None, None, None, None, None, None, None, None),
        (3, 2, 2, "A", d(2023, 2, 7), "S3", 4, 20.0, "", 1, "Retail", "x", "Shipped"),
        (4, 2, 3, "B", d(2023, 1, 6), "S9", 9, 9.0, "VND", 2, "VIP", "y", "Shipped"),
        (5, 3, 2, "C", None, "S1", 3, 1.0, None, 3, "Retail", "z", "Pending"),
        (6, 3, 3, "", d(2023, 3, 1), "S2", 1, 2.0, "\t", None, "", "", ""),
    ]


def _stream(spark, start):
    land = new_work_folder(spark, "test-landing")
    df = spark.createDataFrame(_rows(), SCHEMA)
    for wave in ([1, 2], [3]):
        df.where(F.col("file_id").isin(wave)).repartition(2, "file_id").write.mode("append").parquet(os.path.join(land))
        queries = start(land, df.schema)
        for q in queries if isinstance(queries, list) else [queries]:
            U.run_to_end(q)
    return df


def test_sales_dedup_and_demand_after_restart(spark):
    db = L.work_database(spark, "stream-test")
    ckpt = new_work_folder(spark, "stream-test-ckpt")
    orders, cur, demand = f"`{db}`.`orders`", f"`{db}`.`cur`", f"`{db}`.`demand`"
    df = _stream(spark, lambda src, schema: U.start_sales_dedup(spark, src, schema, orders, cur, ckpt, demand_table=demand))
    expected = P.build_sales(df).select("row_id", "order_id", "currency", "sku")
    got = U.sales_table_view(spark, orders, cur).select("row_id", "order_id", "currency", "sku")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    md = {(r.sku, r.month): r.qty for r in V.monthly_demand(P.build_sales(df)).collect()}
    assert {(r.sku, r.month): r.qty for r in spark.table(demand).collect()} == md
    # Order A moved from (S1, 2023-01) to (S3, 2023-02): the old line was taken out.
    assert ("S1", "2023-01") not in md


def test_last_sale_and_customer_orders(spark):
    db = L.work_database(spark, "stream-test")
    ckpt = new_work_folder(spark, "stream-test-ckpt")
    last, per_order = f"`{db}`.`last`", f"`{db}`.`per_order`"
    df = _stream(spark, lambda src, schema: [
        U.start_last_sale(spark, src, schema, last, os.path.join(ckpt, "a")),
        U.start_customer_orders(spark, src, schema, per_order, os.path.join(ckpt, "b")),
    ])
    got = {r.sku: r.last_sale for r in U.last_sale_view(spark, last).collect()}
    assert got == {"S1": dt.datetime(2023, 1, 5), "S2": dt.datetime(2023, 3, 1), "S3": dt.datetime(2023, 2, 7), "S9": dt.datetime(2023, 1, 6)}
    from sellerlens.operators.customers import rfm_metrics

    expected = sorted(map(tuple, rfm_metrics(df).collect()))
    assert sorted(map(tuple, U.customer_rfm_view(spark, per_order).collect())) == expected


def test_replayed_batch_is_skipped(spark):
    db = L.work_database(spark, "stream-test")
    table = f"`{db}`.`t`"
    first = spark.createDataFrame([("k", 1)], "key string, v long")
    U.upsert_keys(first, table, ["key"], 0)
    U.upsert_keys(spark.createDataFrame([("k", 2)], "key string, v long"), table, ["key"], 0)
    assert spark.table(table).first().v == 1
    U.upsert_keys(spark.createDataFrame([("k", 2)], "key string, v long"), table, ["key"], 1)
    assert spark.table(table).first().v == 2



def test_batches_of_a_new_checkpoint_count_anew(spark):
    table = f"`{L.work_database(spark, 'stream-test')}`.`t`"
    for stream, number, key in (("aa", 0, "k"), ("aa", 1, "l"), ("bb", 0, "m"), ("bb", 0, "n")):
        batch = U.Batch(number)
        batch.stream = stream
        U.upsert_keys(spark.createDataFrame([(key, 1)], "key string, v long"), table, ["key"], batch)
    assert {r.key for r in spark.table(table).collect()} == {"k", "l", "m"}


def test_a_new_version_of_a_table_is_written_once(spark, monkeypatch):
    """The merged rows go straight to the table's new folder, without a copy of the whole table before."""
    table = f"`{L.work_database(spark, 'once')}`.`t`"
    U.upsert_keys(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), table, ["k"], 0)
    changed = spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string")
    monkeypatch.setattr(type(changed), "checkpoint", None)
    U.upsert_keys(changed, table, ["k"], 1)
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_an_upsert_writes_only_the_changed_keys(spark, monkeypatch):
    """What a batch writes follows its changes, not the table; merging the changes shows the same rows."""
    table = f"`{L.work_database(spark, 'changes')}`.`t`"
    U.upsert_keys(spark.range(1000).selectExpr("id k", "'a' v"), table, ["k"], 0)
    before = set(spark.table(table).inputFiles())
    U.upsert_keys(spark.createDataFrame([(2, None), (1000, "d")], "k long, v string"), table, ["k"], 1)
    after = set(spark.table(table).inputFiles())
    assert before < after and spark.read.parquet(*(after - before)).count() == 2
    rows = {i: "a" for i in range(1000)} | {2: None, 1000: "d"}
    assert dict(map(tuple, spark.table(table).collect())) == rows
    monkeypatch.setattr(U, "MOST_PARTS", 2)
    U.upsert_keys(spark.createDataFrame([(3, "e")], "k long, v string"), table, ["k"], 2)
    merged = set(spark.table(table).inputFiles())
    assert not merged & after
    U.upsert_keys(spark.createDataFrame([(3, "f")], "k long, v string"), table, ["k"], 2)
    assert dict(map(tuple, spark.table(table).collect())) == rows | {3: "e"}


def test_an_upsert_into_a_plain_table_keeps_its_rows(spark):
    table = f"`{L.work_database(spark, 'plain')}`.`t`"
    U.write_batch_version(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), table, 4)
    U.upsert_keys(spark.createDataFrame([(3, "x")], "k long, v string"), table, ["k"], 4)
    U.upsert_keys(spark.createDataFrame([("c", 2)], "v string, k int"), table, ["k"], 5)
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a"), (2, "c")]

"""Hand-derived edge cases for the cleaning, inventory and segmentation rules."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from sellerlens.operators import cleaning as C
from sellerlens.operators import customers as R
from sellerlens.operators import inventory as V

PRODUCT_SCHEMA = "row_id long, sku_code string, design_no string, category string, color string, size string"
SALE_SCHEMA = "row_id long, order_id string, date timestamp_ntz, sku string, qty long"


def test_split_address(spark):
    rows = [
        (1, "12 Main St, Ward 3, Hanoi, Vietnam"),
        (2, "Hanoi, Vietnam"),
        (3, "Vietnam"),
        (4, "A, B,"),
        (5, ""),
        (6, None),
        (7, "\tNo 5 , District 1 , HCMC,  VN "),
    ]
    df = spark.createDataFrame(rows, "row_id long, address string")
    got = {r.row_id: (r.city, r.state, r.country) for r in C.split_address(df).collect()}
    assert got[1] == ("12 Main St, Ward 3", "Hanoi", "Vietnam")
    assert got[2] == ("", "Hanoi", "Vietnam")
    assert got[3] == ("", None, "Vietnam")
    assert got[4] == ("A", "B", "")
    assert got[5] == ("", None, "")
    assert got[6] == ("", None, "")
    # Only the ends of each piece are stripped, no-break spaces included.
    assert got[7] == ("No 5 , District 1", "HCMC", "VN")


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([("", "Top"), ("Red", "Top")], [("Red", "Top"), ("Red", "Top")]),
        ([("Red", ""), ("", "Top")], [("Red", ""), ("", "Top")]),
        ([("Red", "Top"), ("Blue", "Top")], [("Red", "Top"), ("Blue", "Top")]),
        ([("Red", "Top"), (" ", "Top")], [("Red", "Top"), (" ", "Top")]),
    ],
)
def test_fill_from_group(spark, rows, expected):
    df = spark.createDataFrame(
        [(i, "D1", c, k) for i, (c, k) in enumerate(rows)], "row_id long, design_no string, color string, category string"
    )
    got = [(r.color, r.category) for r in C.fill_from_group(df).orderBy("row_id").collect()]
    assert got == expected


def test_conflicts_are_all_reported(spark):
    df = spark.createDataFrame(
        [(1, "D1", "Red", "Top"), (2, "D1", "Blue", "Top"), (3, "D2", "Red", "Top"), (4, "D2", "Red", "Set"),
         (5, "D3", "Red", "Top"), (6, "D3", " ", "Top"), (7, None, "x", "y"), (8, "", "z", "y")],
        "row_id long, design_no string, color string, category string",
    )
    got = {(r.design_no, r.column_name): list(r.value_list) for r in C.dependency_conflicts(df).collect()}
    assert got == {
        ("D1", "color"): ["Blue", "Red"],
        ("D2", "category"): ["Set", "Top"],
        ("D3", "color"): [" ", "Red"],
        ("", "color"): ["x", "z"],
    }


def _repair_fixture(spark, without_row_2=False):
    rows = [
        (1, "", "A1", "Top", "Red", "S"),
        (2, "", "B2", "Top", "Blue", "M"),
        (3, "", "C3", "Set", "Pink", "L"),
        (4, "D4-M", "D4", "Set", "Gray", "M"),
        (5, "D4-M", "D4", "Set", "Gray", "L"),
    ]
    if without_row_2:
        rows = [r for r in rows if r[0] != 2]
    products = spark.createDataFrame(rows, PRODUCT_SCHEMA)
    sales = spark.createDataFrame([(1, "o1", None, "A1-S", 1), (2, "o2", None, "C3-L", 1)], SALE_SCHEMA)
    return products, sales


def test_repair_sku_codes_cascade(spark):
    products, sales = _repair_fixture(spark)
    got = {r.row_id: r.sku_code for r in C.repair_sku_codes(products, sales).collect()}
    assert got == {1: "A1-S", 2: "B2-Top-Blue-M", 3: "C3-Set-Pink-L", 4: "D4-Set-Gray-M", 5: "D4-Set-Gray-L"}


def test_repair_sku_codes_per_design(spark):
    products, sales = _repair_fixture(spark)
    got = {r.row_id: r.sku_code for r in C.repair_sku_codes(products, sales, cascade=False).collect()}
    assert got == {1: "A1-S", 2: "B2-Top-Blue-M", 3: "C3-L", 4: "D4-Set-Gray-M", 5: "D4-Set-Gray-L"}


def test_repair_without_a_failing_design_leaves_repeats(spark):
    products, sales = _repair_fixture(spark, without_row_2=True)
    got = {r.row_id: r.sku_code for r in C.repair_sku_codes(products, sales).collect()}
    assert got == {1: "A1-S", 3: "C3-L", 4: "D4-M", 5: "D4-M"}


def test_recover_sku_literal_and_regex(spark):
    products = spark.createDataFrame(
        [(1, "", "D1", "", "", ""), (2, "", "D.", "", "", ""), (3, "", "", "", "", ""), (4, "", "D(", "", "", "")],
        PRODUCT_SCHEMA,
    )
    sales = spark.createDataFrame([(1, "o", None, "D10-S", 1), (2, "o", None, "XD1", 1), (3, "o", None, None, 1)], SALE_SCHEMA)
    lit = {r.design_no: (r.n_matches, r.match) for r in C.recover_sku(products, sales).collect()}
    assert lit == {"D1": (2, None), "D.": (0, None), "": (3, None), "D(": (0, None)}
    rx = {r.design_no: (r.n_matches, r.match) for r in C.recover_sku(products, sales, match="regex").collect()}
    assert rx["D."] == (2, None)
    assert rx["D("] == (None, None)
    assert rx["D1"] == lit["D1"]


@pytest.mark.parametrize(
    "values,expected",
    [
        (["USD", "", " "], ["USD", "USD", "USD"]),
        (["USD", "EUR", ""], ["USD", "EUR", ""]),
        (["USD", "USD ", ""], ["USD", "USD ", ""]),
        (["", ""], ["", ""]),
        (["VND", None, "\t"], ["VND", "VND", "VND"]),
    ],
)
def test_fill_single_value(spark, values, expected):
    df = spark.createDataFrame(list(enumerate(values)), "row_id long, currency string")
    got = [r.currency for r in C.fill_single_value(df).orderBy("row_id").collect()]
    assert got == expected


def test_normalize_products_domain(spark):
    df = spark.createDataFrame(
        [(1, " ab-xxl ", "xxl"), (2, "cd", "XXL"), (3, "ef", "m"), (4, "gh", "Free Size"), (5, "ij", "S ")],
        "row_id long, sku_code string, size string",
    )
    got = {r.row_id: (r.sku_code, r.size) for r in C.normalize_products(df).collect()}
    assert got == {1: ("AB-XXL", "XXL"), 2: ("CD", "XXL"), 3: ("EF", "FREE"), 4: ("GH", "FREE"), 5: ("IJ", "FREE")}


def test_size_from_sku(spark):
    df = spark.createDataFrame(
        [(1, "A-b-M", ""), (2, "NODASH", " "), (3, "", None), (4, "X-L", "S"), (5, "Y-", " ")],
        "row_id long, sku_code string, size string",
    )
    got = {r.row_id: r.size for r in C.size_from_sku(df).collect()}
    assert got == {1: "M", 2: "NODASH", 3: "", 4: "S", 5: ""}


def test_latest_per_key_ties_and_nulls(spark):
    rows = [
        (1, "A", dt.datetime(2023, 5, 1), "x", 1),
        (2, "A", dt.datetime(2023, 6, 1), "y", 1),
        (3, "A", dt.datetime(2023, 6, 1), "z", 1),
        (4, "B", None, "n", 1),
        (5, "B", dt.datetime(2023, 1, 1), "d", 1),
        (6, None, None, "e1", 1),
        (7, "", None, "e2", 1),
        (8, "A ", None, "s", 1),
    ]
    df = spark.createDataFrame(rows, SALE_SCHEMA)
    got = {r.order_id: r.row_id for r in C.latest_per_key(df).collect()}
    assert got == {"A": 2, "B": 5, "": 6, "A ": 8}
    again = {r.order_id: r.row_id for r in C.latest_per_key(C.latest_per_key(df)).collect()}
    assert again == got


@pytest.mark.parametrize(
    "last,days,status",
    [
        (None, 0, "Non-moving"),
        (dt.datetime(2024, 1, 5), -4, "Fast-moving"),
        (dt.datetime(2024, 1, 1), 0, "Non-moving"),
        (dt.datetime(2023, 12, 31, 12), 0, "Non-moving"),
        (dt.datetime(2023, 12, 2), 30, "Fast-moving"),
        (dt.datetime(2023, 12, 1), 31, "Slow-moving"),
        (dt.datetime(2023, 10, 3), 90, "Slow-moving"),
        (dt.datetime(2023, 10, 2), 91, "Non-moving"),
    ],
)
def test_fsn(spark, last, days, status):
    products = spark.createDataFrame([(1, "P-1")], "row_id long, sku_code string")
    sales = spark.createDataFrame([(1, "o", last, "P-1" if last else "OTHER", 1)], SALE_SCHEMA)
    row = V.fsn_classify(products, sales).first()
    assert (row.days_since_last_sale, row.fsn_status) == (days, status)
    textbook = V.fsn_classify(products, sales, zero_is_idle=False).first()
    if last is None:
        assert (textbook.days_since_last_sale, textbook.fsn_status) == (None, "Non-moving")
    elif days <= 30:
        assert textbook.fsn_status == "Fast-moving"


def _months(spark, qtys, sku="S"):
    rows = [(i, f"o{i}", dt.datetime(2023, 1 + i, 1, 10), sku, q) for i, q in enumerate(qtys)]
    return spark.createDataFrame(rows, SALE_SCHEMA)


@pytest.mark.parametrize(
    "qtys,std,mean,cv,xyz,cv_text,xyz_text",
    [
        ([10, 10, 10], 0.0, 7.5, 0.0, "X", 0.0, "X"),
        ([5, 10, 15], 5.0, 8.75, 0.5714285714, "Y", 0.5, "X"),
        ([0, 10, 20], 10.0, 10.0, 1.0, "Y", 1.0, "Y"),
        ([0, 0, 30], 17.3205080757, 11.8301270189, 1.4641016151, "Z", 1.7320508076, "Z"),
        ([0, 0, 0], 0.0, 0.0, 0.0, "X", 0.0, "X"),
        ([7], None, 7.0, 0.0, "X", 0.0, "X"),
    ],
)
def test_xyz(spark, qtys, std, mean, cv, xyz, cv_text, xyz_text):
    row = V.xyz_classify(_months(spark, qtys)).first()
    assert row.n_months == len(qtys)
    assert (row.std is None) == (std is None) and (std is None or row.std == pytest.approx(std))
    assert row.mean == pytest.approx(mean) and row.cv == pytest.approx(cv) and row.xyz == xyz
    plain = V.xyz_classify(_months(spark, qtys), mean_includes_std=False).first()
    assert plain.cv == pytest.approx(cv_text) and plain.xyz == xyz_text


def test_month_list_drops_partial_first_month(spark):
    rows = [(1, "a", dt.datetime(2023, 1, 15), "S", 1), (2, "b", dt.datetime(2023, 3, 10), "S", 2)]
    df = spark.createDataFrame(rows, SALE_SCHEMA)
    assert [r.month for r in V.densify_months(df).orderBy("month").collect()] == ["2023-02", "2023-03"]
    kept = V.densify_months(df, keep_partial_first=True).orderBy("month").collect()
    assert [(r.month, r.qty) for r in kept] == [("2023-01", 1), ("2023-02", 0), ("2023-03", 2)]
    first_day = spark.createDataFrame([(1, "a", dt.datetime(2023, 1, 1, 23), "S", 1), (2, "b", dt.datetime(2023, 3, 10), "S", 2)], SALE_SCHEMA)
    assert V.densify_months(first_day).count() == 3


def test_densify_grid_size(spark):
    rows = [(i, f"o{i}", dt.datetime(2023, 1 + i % 4, 1), f"S{i % 3}", i) for i in range(12)]
    rows.append((99, "x", None, "ONLY_NULL_DATE", 5))
    df = spark.createDataFrame(rows, SALE_SCHEMA)
    grid = V.densify_months(df)
    assert grid.count() == 4 * 4
    assert grid.where(F.col("sku") == "ONLY_NULL_DATE").agg(F.sum("qty")).first()[0] == 0


def test_no_months_gives_no_rows(spark):
    df = spark.createDataFrame([(1, "a", dt.datetime(2023, 1, 15), "S", 1)], SALE_SCHEMA)
    assert V.xyz_classify(df).count() == 0
    assert V.densify_months(df).count() == 0


def test_rule_segment_counts(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    counts = {r.s: r.n for r in df.select(R.rule_segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").agg(F.count("*").alias("n")).collect()}
    assert counts == {
        "Champions": 1, "Loyal Customers": 19, "New Customers": 15, "Potential Loyalist": 30,
        "Need Attention": 20, "Lost": 8, "Others": 32,
    }


def test_standardize_constant_feature(spark):
    df = spark.createDataFrame([(i, 5, i, 2.0 * i) for i in range(4)], "customer_id long, recency long, frequency long, monetary double")
    rows = R.standardize(df).orderBy("customer_id").collect()
    assert all(r.z_recency == 0.0 for r in rows)
    assert rows[0].z_frequency == pytest.approx(-1.3416407865)


def test_quintile_scores_share_ties(spark):
    rfm = spark.createDataFrame(
        [(i, 10 if i < 5 else i, 1, float(i)) for i in range(10)],
        "customer_id long, recency long, frequency long, monetary double",
    )
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in R.rfm_quintile_scores(rfm).collect()}
    # Equal frequency everywhere: everyone shares position 1.
    assert {v[1] for v in got.values()} == {1}
    # Monetary 0..9 ascending: positions 1..10, score ceil(5p/10).
    assert [got[i][2] for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    # Recency 10 shared by five customers, all later ones lower (better): those five rank first.
    assert {got[i][0] for i in range(5)} == {1}


def test_cluster_profile_ties_stay_ties(spark):
    df = spark.createDataFrame(
        [(i, 3, 0.1 * i, 0.3, 0) for i in range(7)], "customer_id long, recency long, frequency double, monetary double, cluster int"
    )
    named = R.name_segments(df).collect()
    assert {r.segment_name for r in named} == {"Lost Customers"}

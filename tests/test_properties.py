"""Properties checked on generated rows against plain Python models."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sellerlens.operators import cleaning as C

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

order_ids = st.one_of(st.none(), st.sampled_from(["", "1", "1 ", "2", "3"]))
dates = st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.datetime(2023, 1, 1) + dt.timedelta(days=d)))


@SETTINGS
@given(st.lists(st.tuples(order_ids, dates), min_size=1, max_size=40))
def test_latest_per_key_matches_model(spark, rows):
    data = [(i, o, d) for i, (o, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_id long, order_id string, date timestamp_ntz").repartition(3)
    got = {r.order_id: r.row_id for r in C.latest_per_key(df).collect()}
    best: dict[str, tuple] = {}
    for i, o, d in data:
        key = o or ""
        rank = (d is not None, d or dt.datetime.min, -i)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, i)
    assert got == {k: v[1] for k, v in best.items()}


codes = st.text(alphabet="AB1-", min_size=0, max_size=6)


@SETTINGS
@given(st.lists(codes, min_size=1, max_size=6), st.lists(st.one_of(st.none(), codes), min_size=0, max_size=12))
def test_recover_sku_matches_substring_model(spark, designs, sold):
    products = spark.createDataFrame(
        [(i, "", d, "", "", "") for i, d in enumerate(designs)],
        "row_id long, sku_code string, design_no string, category string, color string, size string",
    )
    sales = spark.createDataFrame([(i, "o", None, s, 1) for i, s in enumerate(sold)], "row_id long, order_id string, date timestamp_ntz, sku string, qty long")
    got = {r.design_no: (r.n_matches, r.match) for r in C.recover_sku(products, sales).collect()}
    distinct_sold = {s or "" for s in sold}
    for d in set(designs):
        hits = sorted(s for s in distinct_sold if d in s)
        assert got[d] == (len(hits), hits[0] if len(hits) == 1 else None)


def test_copied_files_hold_the_same_distinct_rows(spark):
    from sellerlens.operators.audits import copied_files

    # Made-up sheet rows: file 2 repeats file 1 in another order, file 3 lacks its repeated
    # line, file 4 swaps a null between columns, file 5 repeats file 1 again but was exported later.
    base = [("o1", None, 1), ("o1", None, 1), ("o2", "x", None)]
    rows = [(i, f, r, *v) for i, (f, r, v) in enumerate(
        [(1, n, v) for n, v in enumerate(base)]
        + [(2, n, v) for n, v in enumerate(reversed(base))]
        + [(3, 0, base[0]), (3, 1, base[2])]
        + [(4, 0, ("o1", None, 1)), (4, 1, ("o1", None, 1)), (4, 2, ("o2", None, "x"))]
        + [(5, n, v) for n, v in enumerate(base)]
    )]
    df = spark.createDataFrame(
        [(i, f, r, a, b, str(c) if c is not None else None) for i, f, r, a, b, c in rows],
        "row_id long, file_id long, sheet_row int, order_id string, sku string, status string",
    )
    books = spark.createDataFrame(
        [(f, dt.datetime(2023, 1, f)) for f in range(1, 6)], "file_id long, exported_at timestamp_ntz"
    )
    got = sorted(tuple(r) for r in copied_files(df, books).collect())
    assert got == [(2, 1, 3), (3, 1, 2), (5, 1, 3)]


addresses = st.text(alphabet=["a", "B", ",", " ", "\t", " ", "　", "\x1f"], max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), addresses), min_size=1, max_size=20))
def test_split_address_matches_python(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "row_id long, address string")
    got = {r.row_id: (r.country, r.state, r.city) for r in C.split_address(df).collect()}
    for i, v in enumerate(values):
        parts = (v or "").split(",")
        expected = (parts[-1].strip(), parts[-2].strip() if len(parts) >= 2 else None, ",".join(parts[:-2]).strip())
        assert got[i] == expected, (v, got[i], expected)


moments = st.datetimes(min_value=dt.datetime(2022, 12, 1), max_value=dt.datetime(2024, 3, 1))


@SETTINGS
@given(st.lists(moments, min_size=1, max_size=30))
def test_whole_days_match_floor_division(spark, values):
    from sellerlens.functions.dates import as_of_literal, whole_days_between

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, ts timestamp_ntz")
    got = {r.i: r.d for r in df.select("i", whole_days_between("ts", as_of_literal()).alias("d")).collect()}
    as_of = dt.datetime(2024, 1, 1)
    assert got == {i: (as_of - v) // dt.timedelta(days=1) for i, v in enumerate(values)}


sizes = st.one_of(st.none(), st.text(alphabet=["s", "M", "x", "L", " ", "\t", " "], max_size=4))


@SETTINGS
@given(st.lists(st.tuples(sizes, sizes), min_size=1, max_size=25))
def test_normalize_products_matches_python(spark, rows):
    df = spark.createDataFrame([(i, c, s) for i, (c, s) in enumerate(rows)], "row_id long, sku_code string, size string")
    got = {r.row_id: (r.sku_code, r.size) for r in C.normalize_products(df).collect()}
    domain = {s or "" for _, s in rows}
    for i, (c, s) in enumerate(rows):
        norm = (s or "").strip().upper()
        assert got[i] == ((c or "").strip().upper(), norm if norm in domain else "FREE")


attrs = st.one_of(st.none(), st.sampled_from(["", " ", "Red", "red", "Blue"]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "", "D1", "D2"]), attrs, attrs), min_size=1, max_size=25))
def test_dependency_conflicts_match_model(spark, rows):
    df = spark.createDataFrame(
        [(i, d, c, k) for i, (d, c, k) in enumerate(rows)], "row_id long, design_no string, color string, category string"
    )
    got = {(r.design_no, r.column_name): list(r.value_list) for r in C.dependency_conflicts(df).collect()}
    expected = {}
    for col, pos in (("color", 1), ("category", 2)):
        values: dict[str, set] = {}
        for row in rows:
            v = row[pos] or ""
            if v != "":
                values.setdefault(row[0] or "", set()).add(v)
        for design, vs in values.items():
            if len(vs) > 1:
                expected[(design, col)] = sorted(vs)
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["", " ", "A", "a", "A "])), min_size=1, max_size=25))
def test_flag_bad_keys_match_model(spark, codes):
    df = spark.createDataFrame(list(enumerate(codes)), "row_id long, sku_code string")
    got = {r.row_id: (r.reason, r.copies) for r in C.flag_bad_keys(df).collect()}
    counts: dict[str, int] = {}
    for c in codes:
        counts[c or ""] = counts.get(c or "", 0) + 1
    expected = {
        i: ("empty" if (c or "") == "" else "repeated", counts[c or ""])
        for i, c in enumerate(codes)
        if (c or "") == "" or counts[c or ""] > 1
    }
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["", " ", "\t", "VND", "VND ", "USD"])), min_size=1, max_size=20))
def test_fill_single_value_matches_model(spark, values):
    df = spark.createDataFrame([(i, v or "") for i, v in enumerate(values)], "row_id long, currency string")
    got = [r.currency for r in C.fill_single_value(df).orderBy("row_id").collect()]
    present = {v for v in (x or "" for x in values) if v.strip() != ""}
    fill = next(iter(present)) if len(present) == 1 else None
    assert got == [fill if fill is not None and (v or "").strip() == "" else (v or "") for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "", "D1", "D2"]), attrs, attrs), min_size=1, max_size=25))
def test_first_complete_row_matches_model(spark, rows):
    df = spark.createDataFrame(
        [(i, d, c, k) for i, (d, c, k) in enumerate(rows)], "row_id long, design_no string, color string, category string"
    )
    got = {r.design_no: (r.donor_row_id, r.color, r.category) for r in C.first_complete_row(df).collect()}
    expected: dict[str, tuple] = {}
    for i, (d, c, k) in enumerate(rows):
        if (c or "") != "" and (k or "") != "" and (d or "") not in expected:
            expected[d or ""] = (i, c, k)
    assert got == expected

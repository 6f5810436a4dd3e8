"""Inventory analytics: stock movement (FSN) and demand variability (XYZ).

Monthly demand is kept in long form, `(sku, month, qty)`. The zero-filled
SKU x month grid is never joined: each SKU's months are gathered into a map
whose size is bounded by the number of months in the data, and the grid,
the statistics and the pivot are read from that map with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.config import AS_OF, FAST_DAYS, SLOW_DAYS, X_MAX_CV, Y_MAX_CV
from sellerlens.functions.dates import as_of_literal, month_of, whole_days_between
from sellerlens.functions.text import blank, null_to_empty, quoted, strip


def last_sale_per_sku(
    sales: DataFrame, sku_col: str = "sku", date_col: str = "date", as_of: str = AS_OF
) -> DataFrame:
    """Latest sale per raw SKU ('' for null) and whole days from it to `as_of`."""
    last = (
        sales.where(F.col(date_col).isNotNull())
        .groupBy(null_to_empty(sku_col).alias("sku"))
        .agg(F.max(date_col).alias("last_sale"))
    )
    return last.withColumn("days_since_last_sale", whole_days_between("last_sale", as_of_literal(as_of)))


def fsn_status(days: Column, zero_is_idle: bool = True) -> Column:
    """Fast (<= 30 days), slow (<= 90) or non-moving; 0 days is idle by default."""
    chain = F.when(days.isNull(), F.lit("Non-moving"))
    if zero_is_idle:
        chain = chain.when(days == 0, F.lit("Non-moving"))
    return (
        chain.when(days <= FAST_DAYS, F.lit("Fast-moving"))
        .when(days <= SLOW_DAYS, F.lit("Slow-moving"))
        .otherwise(F.lit("Non-moving"))
    )


def fsn_classify(
    products: DataFrame,
    sales: DataFrame,
    as_of: str = AS_OF,
    zero_is_idle: bool = True,
    product_sku_col: str = "sku_code",
    sku_col: str = "sku",
    date_col: str = "date",
) -> DataFrame:
    """Every product row with days since its SKU's last sale and its FSN status.

    The SKU code is renamed `sku`. Sales SKUs are matched exactly. With the
    default `zero_is_idle=True`, a SKU that never sold gets 0 days, and 0
    days (never sold, or sold less than a day before `as_of`) is
    'Non-moving'. With `zero_is_idle=False` never-sold stays null and
    anything up to 30 days, 0 and negatives included, is fast.
    """
    last = last_sale_per_sku(sales, sku_col, date_col, as_of).select(
        F.col("sku").alias("_sold_sku"), F.col("days_since_last_sale").alias("_days")
    )
    joined = products.join(last, products[product_sku_col] == last["_sold_sku"], "left")
    days = F.coalesce(F.col("_days"), F.lit(0).cast("long")) if zero_is_idle else F.col("_days")
    cols = [F.col(c).alias("sku") if c == product_sku_col else F.col(quoted(c)) for c in products.columns]
    return joined.select(
        *cols,
        days.alias("days_since_last_sale"),
        fsn_status(days, zero_is_idle).alias("fsn_status"),
    )


def monthly_demand(sales: DataFrame, sku_col: str = "sku", date_col: str = "date", qty_col: str = "qty") -> DataFrame:
    """Quantity per (raw SKU, 'yyyy-MM') over rows with a date; all-null sums are 0."""
    return (
        sales.where(F.col(date_col).isNotNull())
        .groupBy(null_to_empty(sku_col).alias("sku"), month_of(date_col).alias("month"))
        .agg(F.coalesce(F.sum(qty_col), F.lit(0)).cast("long").alias("qty"))
    )


def _months_aggregate(date_col: str, keep_partial_first: bool) -> Column:
    first = F.to_date(F.min(date_col))
    last = F.to_date(F.max(date_col))
    start = F.trunc(first, "MM") if keep_partial_first else F.when(
        F.dayofmonth(first) == 1, first
    ).otherwise(F.add_months(F.trunc(first, "MM"), 1))
    end = F.trunc(last, "MM")
    months = F.when(
        start <= end,
        F.transform(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")), lambda d: F.date_format(d, "yyyy-MM")),
    ).otherwise(F.array().cast("array<string>"))
    return months.alias("months")


def month_list(sales: DataFrame, date_col: str = "date", keep_partial_first: bool = False) -> Column:
    """The months of the data's range as a scalar array of 'yyyy-MM' strings.

    The list covers every first-of-month m with first <= m <= last, taken on
    calendar dates; so the first month is dropped unless the earliest date
    is on its 1st. `keep_partial_first=True` keeps it anyway. An empty range
    gives an empty array (reversed sequence bounds would raise).
    """
    return sales.where(F.col(date_col).isNotNull()).agg(_months_aggregate(date_col, keep_partial_first)).scalar()


def monthly_quantities(
    sales: DataFrame, sku_col: str = "sku", date_col: str = "date", qty_col: str = "qty"
) -> DataFrame:
    """One row per distinct SKU ('' for null) with a map month -> quantity.

    SKUs whose rows all lack a date get an empty map. Quantities are summed
    per (SKU, month) with map-side combining first, so the second step
    gathers at most one entry per month for each SKU.
    """
    per_month = sales.groupBy(
        null_to_empty(sku_col).alias("sku"), F.when(F.col(date_col).isNotNull(), month_of(date_col)).alias("month")
    ).agg(F.coalesce(F.sum(qty_col), F.lit(0)).cast("long").alias("qty"))
    return per_month.groupBy("sku").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "qty")))).alias(
            "by_month"
        )
    )


def _grid_values(months: Column) -> Column:
    return F.transform(months, lambda m: F.coalesce(F.try_element_at(F.col("by_month"), m), F.lit(0).cast("long")))


def densify_months(
    sales: DataFrame,
    keep_partial_first: bool = False,
    sku_col: str = "sku",
    date_col: str = "date",
    qty_col: str = "qty",
) -> DataFrame:
    """Every distinct SKU x every month of the range, with 0 where nothing sold."""
    months = month_list(sales, date_col, keep_partial_first)
    per_sku = monthly_quantities(sales, sku_col, date_col, qty_col).withColumn("_months", months)
    cells = F.arrays_zip(F.col("_months").alias("month"), _grid_values(F.col("_months")).alias("qty"))
    return per_sku.select("sku", F.explode(cells).alias("cell")).select(
        "sku", F.col("cell.month").alias("month"), F.col("cell.qty").alias("qty")
    )


def xyz_class(cv: Column) -> Column:
    return F.when(cv <= X_MAX_CV, F.lit("X")).when(cv <= Y_MAX_CV, F.lit("Y")).otherwise(F.lit("Z"))


def _xyz_stats(per_sku: DataFrame, months: Column, mean_includes_std: bool) -> DataFrame:
    values = _grid_values(months)
    n = F.size(months)
    df = per_sku.select("sku", "by_month", n.alias("n_months"), values.alias("_q")).withColumn(
        "total_qty", F.aggregate(F.col("_q"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    )
    plain_mean = F.try_divide(F.col("total_qty"), F.col("n_months"))
    squares = F.aggregate(F.col("_q"), F.lit(0.0), lambda acc, x: acc + (x - plain_mean) * (x - plain_mean))
    std = F.when(F.col("n_months") > 1, F.sqrt(squares / (F.col("n_months") - 1)))
    df = df.withColumn("std", std)
    if mean_includes_std:
        mean = F.when(
            F.col("std").isNull(), plain_mean
        ).otherwise((F.col("total_qty") + F.col("std")) / (F.col("n_months") + 1))
    else:
        mean = plain_mean
    df = df.withColumn("mean", mean)
    cv = (
        F.when(F.col("std").isNull(), F.lit(0.0))
        .when(F.col("mean") == 0, F.when(F.col("std") == 0, F.lit(0.0)).otherwise(F.lit(float("inf"))))
        .otherwise(F.col("std") / F.col("mean"))
    )
    return (
        df.withColumn("cv", cv)
        .withColumn("xyz", xyz_class(F.col("cv")))
        .withColumn("n_months", F.col("n_months").cast("int"))
        .where(F.col("n_months") > 0)
    )


def xyz_classify(
    sales: DataFrame,
    mean_includes_std: bool = True,
    keep_partial_first: bool = False,
    sku_col: str = "sku",
    date_col: str = "date",
    qty_col: str = "qty",
) -> DataFrame:
    """Demand variability per SKU over the zero-filled months of the range.

    std is the sample deviation of the monthly quantities. By default the
    mean counts the deviation as one more value, (total + std) / (n + 1),
    the figure the stored report table carries; `mean_includes_std=False`
    gives the textbook total / n. cv = std / mean, 0 when undefined; X up to
    0.5, Y up to 1.0, else Z.
    """
    months = month_list(sales, date_col, keep_partial_first)
    per_sku = monthly_quantities(sales, sku_col, date_col, qty_col).withColumn("_months", months)
    return _xyz_stats(per_sku, F.col("_months"), mean_includes_std).select(
        "sku", "n_months", "total_qty", "std", "mean", "cv", "xyz"
    )


def collect_months(sales: DataFrame, date_col: str = "date", keep_partial_first: bool = False) -> list[str]:
    """The month list on the driver; it holds one string per month of the range."""
    row = sales.where(F.col(date_col).isNotNull()).agg(_months_aggregate(date_col, keep_partial_first)).first()
    return list(row["months"]) if row is not None and row["months"] is not None else []


def pivot_months(
    sales: DataFrame,
    keep_partial_first: bool = False,
    with_stats: bool = False,
    mean_includes_std: bool = True,
    sku_col: str = "sku",
    date_col: str = "date",
    qty_col: str = "qty",
) -> DataFrame:
    """One row per SKU and one double column per month, ascending ('yyyy-MM' names).

    The column set depends on the data, so the month list is fetched first
    (one string per month). With `with_stats=True` the XYZ columns follow
    the months: std, mean, cv, XYZ, the layout of the stored report table.
    """
    months = collect_months(sales, date_col, keep_partial_first)
    per_sku = monthly_quantities(sales, sku_col, date_col, qty_col)
    month_cols = [
        F.coalesce(F.try_element_at(F.col("by_month"), F.lit(m)), F.lit(0)).cast("double").alias(m) for m in months
    ]
    if not with_stats:
        return per_sku.select("sku", *month_cols) if months else per_sku.select("sku").where(F.lit(False))
    months_col = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")
    stats = _xyz_stats(per_sku, months_col, mean_includes_std)
    return stats.select("sku", *month_cols, "std", "mean", "cv", F.col("xyz").alias("XYZ"))


def stock_cover(products: DataFrame, sales: DataFrame, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """(sku, stock, sold_90d, cover_days): how long the stock of each catalogue SKU lasts at its recent pace.

    The stock is that of the SKU's latest product row; sales count if dated within `days` before the
    as-of time. cover_days is null where the stock is unknown or nothing was sold. SKUs match without
    regard to case and outer white space.
    """
    def code(c: str) -> Column:
        return F.upper(strip(F.col(c)))

    end = as_of_literal(as_of)
    recent = sales.where((F.col("date") >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col("date") < end))
    sold = recent.groupBy(code("sku").alias("sku")).agg(F.sum("qty").alias("sold"))
    stock = products.where(~blank("sku_code")).groupBy(code("sku_code").alias("sku")).agg(F.max_by("stock", "row_id").alias("stock"))
    pace = F.coalesce("sold", F.lit(0))
    cover = F.when(pace > 0, days * F.greatest(F.col("stock"), F.when(F.col("stock").isNotNull(), 0)).cast("double") / pace)
    return stock.join(sold, "sku", "left").select("sku", "stock", pace.cast("long").alias("sold_90d"), cover.alias("cover_days"))

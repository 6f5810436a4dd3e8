"""Dashboard reports over the order-level sales and the repaired products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.dates import month_of
from sellerlens.functions.text import null_to_empty, strip
from sellerlens.jobs.sqltext import BUILD_PRODUCTS_CTE, BUILD_SALES_CTE, month
from sellerlens.jobs.sqltext import strip as strip_sql
from sellerlens.operators import cleaning as C
from sellerlens.operators import baskets, currencies
from sellerlens.operators.ranking import rank_by_value
from sellerlens.plans import tables as P
from sellerlens.sources.tables import read_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_rows")


def _built_sales(spark: SparkSession, folder: str) -> DataFrame:
    return P.build_sales(_sales(spark, folder))


def _built_products(spark: SparkSession, folder: str) -> DataFrame:
    return P.build_products(read_table(spark, folder, "product_sheet"), _sales(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, revenue and buying customers per calendar month."""
    s = _built_sales(spark, folder).where(F.col("date").isNotNull())
    return s.groupBy(month_of("date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


MONTHLY_SALES_TREND_SQL = f"""
WITH {BUILD_SALES_CTE}
SELECT {month('date')} AS month, count(*) AS orders, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty,
       coalesce(sum(amount), 0.0) AS revenue, count(DISTINCT customer_id) AS customers
FROM sales WHERE date IS NOT NULL GROUP BY 1
"""


def sales_by_status_type(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per month and status type (Completed, Pending, Cancelled).

    Statuses are matched after stripping and lower-casing both sides; the
    status dimension is a fixed twelve-row table, so it is broadcast.
    """
    s = _built_sales(spark, folder).where(F.col("date").isNotNull())
    dim = P.build_status_dim(spark).select(F.lower(F.col("status")).alias("_key"), F.col("type").alias("status_type"))
    keyed = s.withColumn("_key", F.lower(strip(null_to_empty("status"))))
    joined = keyed.join(F.broadcast(dim), "_key", "left")
    return joined.groupBy(month_of("date").alias("month"), "status_type").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")
    )


_STATUS_VALUES = """
  ('shipped', 'Pending'), ('shipped - delivered to buyer', 'Completed'), ('cancelled', 'Cancelled'),
  ('payment_failed', 'Cancelled'), ('pending - waiting for pick up', 'Pending'),
  ('shipped - picked up', 'Completed'), ('shipped - returned to seller', 'Cancelled'), ('pending', 'Pending'),
  ('shipped - lost in transit', 'Cancelled'), ('shipped - out for delivery', 'Pending'),
  ('shipped - rejected by buyer', 'Cancelled'), ('shipped - returning to seller', 'Cancelled')"""

SALES_BY_STATUS_TYPE_SQL = f"""
WITH {BUILD_SALES_CTE}, dim(k, status_type) AS (VALUES {_STATUS_VALUES})
SELECT {month('date')} AS month, dim.status_type, count(*) AS orders, coalesce(sum(amount), 0.0) AS revenue
FROM sales LEFT JOIN dim ON lower({strip_sql('sales.status')}) = dim.k
WHERE date IS NOT NULL GROUP BY ALL
"""


def sku_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per sold SKU: orders, units, revenue, last sale and revenue rank (1 = highest)."""
    s = _built_sales(spark, folder)
    per = s.groupBy(null_to_empty("sku").alias("sku")).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.max("date").alias("last_sale"),
    )
    ranked = rank_by_value(per, "revenue", "revenue_rank", descending=True)
    return ranked.select("sku", "orders", "qty", "revenue", "last_sale", F.col("revenue_rank").cast("int"))


SKU_PERFORMANCE_SQL = f"""
WITH {BUILD_SALES_CTE}, per AS (
  SELECT sku, count(*) AS orders, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty,
         coalesce(sum(amount), 0.0) AS revenue, max(date) AS last_sale
  FROM sales GROUP BY sku
)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM per
"""


def shop_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per seller shop and month, the shop from the kept row's workbook."""
    s = _built_sales(spark, folder).where(F.col("date").isNotNull())
    books = read_table(spark, folder, "workbooks").select("file_id", "shop")
    return (
        s.join(books, "file_id", "inner")
        .groupBy("shop", month_of("date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        )
    )


SHOP_MONTHLY_SALES_SQL = f"""
WITH {BUILD_SALES_CTE}
SELECT w.shop, {month('s.date')} AS month, count(*) AS orders, CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS qty,
       coalesce(sum(s.amount), 0.0) AS revenue
FROM sales s JOIN workbooks w ON s.file_id = w.file_id
WHERE s.date IS NOT NULL GROUP BY ALL
"""


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product category and month; unmatched SKUs fall under null."""
    products = _built_products(spark, folder)
    category = products.groupBy(F.col("sku_code").alias("sku")).agg(
        F.min_by("category", "row_id").alias("category")
    )
    s = _built_sales(spark, folder).where(F.col("date").isNotNull())
    return (
        s.join(category, "sku", "left")
        .groupBy("category", month_of("date").alias("month"))
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        )
    )


CATEGORY_SALES_SQL = f"""
WITH {BUILD_SALES_CTE}, {BUILD_PRODUCTS_CTE}, cat AS (
  SELECT sku_code, arg_min(category, row_id) AS category FROM products GROUP BY sku_code
)
SELECT cat.category, {month('s.date')} AS month, CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS qty,
       coalesce(sum(s.amount), 0.0) AS revenue
FROM sales s LEFT JOIN cat ON s.sku = cat.sku_code
WHERE s.date IS NOT NULL GROUP BY ALL
"""


def order_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-SKU orders: their lines, the kept SKU and the revenue the one-row rule drops."""
    raw = _sales(spark, folder)
    per = raw.groupBy(null_to_empty("order_id").alias("order_id")).agg(
        F.count("*").alias("lines"),
        F.count_distinct(null_to_empty("sku")).alias("_skus"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("_total"),
    ).where(F.col("_skus") > 1)
    kept = P.build_sales(raw).select("order_id", F.col("sku").alias("kept_sku"), F.col("amount").alias("_kept"))
    return per.join(kept, "order_id", "inner").select(
        "order_id", "lines", "kept_sku", (F.col("_total") - F.coalesce(F.col("_kept"), F.lit(0.0))).alias("dropped_amount")
    )


ORDER_LINES_DROPPED_SQL = f"""
WITH {BUILD_SALES_CTE}, per AS (
  SELECT coalesce(order_id, '') AS order_id, count(*) AS lines, count(DISTINCT coalesce(sku, '')) AS skus,
         coalesce(sum(amount), 0.0) AS total
  FROM sale_rows GROUP BY 1
)
SELECT per.order_id, per.lines, sales.sku AS kept_sku, per.total - coalesce(sales.amount, 0.0) AS dropped_amount
FROM per JOIN sales ON per.order_id = sales.order_id WHERE per.skus > 1
"""


def unmatched_sale_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Sold SKU values that match no repaired product code, and whether normalising would match."""
    codes = _built_products(spark, folder).select(F.col("sku_code").alias("_code")).distinct()
    sold = _sales(spark, folder).where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count("*").alias("rows"))
    unmatched = sold.join(codes, sold["sku"] == codes["_code"], "left_anti")
    flagged = unmatched.withColumn("_norm", F.upper(strip("sku"))).join(
        codes.select(F.col("_code").alias("_norm"), F.lit(True).alias("_hit")), "_norm", "left"
    )
    return flagged.select("sku", "rows", F.coalesce(F.col("_hit"), F.lit(False)).alias("matches_normalized"))


UNMATCHED_SALE_SKUS_SQL = f"""
WITH {BUILD_PRODUCTS_CTE}, codes AS (SELECT DISTINCT sku_code FROM products),
sold_rows AS (SELECT sku, count(*) AS rows FROM sale_rows WHERE sku IS NOT NULL GROUP BY sku)
SELECT sku, rows, upper({strip_sql('sku')}) IN (SELECT sku_code FROM codes) AS matches_normalized
FROM sold_rows WHERE sku NOT IN (SELECT sku_code FROM codes)
"""


def run_checks_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the data problems a run warns about, one row per check."""
    products = read_table(spark, folder, "product_sheet")
    raw = _sales(spark, folder)
    conflicts = C.dependency_conflicts(products).select(F.count_distinct("design_no")).scalar()
    flags = C.flag_bad_keys(products)
    empty_rows = flags.where(F.col("reason") == "empty").select(F.count("*")).scalar()
    repeated_rows = flags.where(F.col("reason") == "repeated").select(F.count("*")).scalar()
    currencies = C.single_value_stats(C.fill_blanks(raw), "currency").select("distinct_values").scalar()
    total = raw.select(F.count("*")).scalar()
    kept = C.latest_per_key(raw.select("row_id", "order_id", "date")).select(F.count("*")).scalar()
    unmatched = unmatched_sale_skus(spark, folder).select(F.count("*")).scalar()
    checks = [
        ("conflicting_designs", conflicts),
        ("empty_sku_rows", empty_rows),
        ("repeated_sku_rows", repeated_rows),
        ("distinct_currencies", currencies),
        ("removed_order_rows", total - kept),
        ("unmatched_sale_skus", unmatched),
    ]
    return spark.range(1).select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("check"), v.cast("long").alias("value")) for k, v in checks])).alias(
            "c"
        )
    ).select("c.check", "c.value")


def _checks_sql() -> str:
    from sellerlens.jobs.cleaning import DEPENDENCY_CONFLICTS_SQL, FLAG_BAD_KEYS_SQL, LATEST_PER_KEY_SQL

    return f"""
SELECT 'conflicting_designs' AS "check", (SELECT count(DISTINCT design_no) FROM ({DEPENDENCY_CONFLICTS_SQL})) AS value
UNION ALL SELECT 'empty_sku_rows', (SELECT count(*) FROM ({FLAG_BAD_KEYS_SQL}) WHERE reason = 'empty')
UNION ALL SELECT 'repeated_sku_rows', (SELECT count(*) FROM ({FLAG_BAD_KEYS_SQL}) WHERE reason = 'repeated')
UNION ALL SELECT 'distinct_currencies', (SELECT count(DISTINCT coalesce(currency, '')) FROM sale_rows
                                         WHERE {strip_sql("coalesce(currency, '')")} <> '')
UNION ALL SELECT 'removed_order_rows', (SELECT max(removed_rows) FROM ({LATEST_PER_KEY_SQL}))
UNION ALL SELECT 'unmatched_sale_skus', (SELECT count(*) FROM ({UNMATCHED_SALE_SKUS_SQL}))
"""


RUN_CHECKS_SUMMARY_SQL = _checks_sql()


def currency_amounts_converted(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale at home and abroad with its amount in VND; amounts without a rate are reported."""
    columns = ["row_id", "file_id", "date", "amount", "currency"]
    sales = reduce(DataFrame.unionByName, [
        read_table(spark, folder, name).select(F.lit(name).alias("source"), *columns) for name in ("sale_rows", "regional_sale_rows")])
    converted = currencies.converted_amounts(sales, read_table(spark, folder, "exchange_rates"))
    currencies.report_missing_rates(converted, sales)
    return converted.withColumnRenamed("amount", "amount_vnd")


def skus_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of SKUs that share orders, and how much more often than by chance, for bundles and cross-selling."""
    return baskets.bought_together(_sales(spark, folder))


SKUS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
  SELECT DISTINCT order_id, upper({strip_sql('sku')}) AS sku FROM sale_rows
  WHERE {strip_sql('sku')} <> '' AND {strip_sql('order_id')} <> ''
), each AS (SELECT sku, count(*) AS n FROM items GROUP BY sku), shared AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL
)
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM shared JOIN each a ON a.sku = sku_a JOIN each b ON b.sku = sku_b
"""

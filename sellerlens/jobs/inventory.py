"""Jobs for stock movement (FSN) and demand variability (XYZ)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.jobs.sqltext import BUILD_PRODUCTS_CTE, BUILD_SALES_CTE, month, whole_days
from sellerlens.jobs.sqltext import strip as strip_sql
from sellerlens.operators import inventory as V
from sellerlens.plans import loading as L
from sellerlens.plans import tables as P
from sellerlens.sources.tables import read_table


def _built_sales(spark: SparkSession, folder: str) -> DataFrame:
    return P.build_sales(read_table(spark, folder, "sale_rows"))


def _built_products(spark: SparkSession, folder: str) -> DataFrame:
    return P.build_products(read_table(spark, folder, "product_sheet"), read_table(spark, folder, "sale_rows"))


STOCK_COLUMNS = [
    "row_id", "file_id", "sheet_row", "sku", "design_no", "category", "color", "size", "stock", "price",
    "days_since_last_sale", "fsn_status",
]


def last_sale_per_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sale per SKU of the order-level sales and whole days from it to the as-of date."""
    return V.last_sale_per_sku(_built_sales(spark, folder))


LAST_SALE_PER_SKU_SQL = f"""
WITH {BUILD_SALES_CTE}
SELECT sku, max(date) AS last_sale, {whole_days('max(date)')} AS days_since_last_sale
FROM sales WHERE date IS NOT NULL GROUP BY sku
"""


def _stock(spark: SparkSession, folder: str) -> DataFrame:
    return P.build_stock_fns(_built_products(spark, folder), _built_sales(spark, folder)).select(*STOCK_COLUMNS)


def build_stock_fns(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write the stock table: fast, slow or non-moving status for every repaired product row."""
    return L.store_table(_stock(spark, folder), "stock_fns", database)


_FSN_CTE = f"""
last AS (
  SELECT sku, {whole_days('max(date)')} AS days FROM sales WHERE date IS NOT NULL GROUP BY sku
)"""

BUILD_STOCK_FNS_SQL = f"""
WITH {BUILD_SALES_CTE}, {BUILD_PRODUCTS_CTE}, {_FSN_CTE}, fsn AS (
  SELECT p.row_id, p.file_id, p.sheet_row, p.sku_code AS sku, p.design_no, p.category, p.color, p.size, p.stock,
         p.price, coalesce(l.days, 0) AS days_since_last_sale
  FROM products p LEFT JOIN last l ON p.sku_code = l.sku
)
SELECT *, CASE WHEN days_since_last_sale = 0 THEN 'Non-moving' WHEN days_since_last_sale <= 30 THEN 'Fast-moving'
               WHEN days_since_last_sale <= 90 THEN 'Slow-moving' ELSE 'Non-moving' END AS fsn_status
FROM fsn
"""


def fsn_classify_textbook(spark: SparkSession, folder: str) -> DataFrame:
    """FSN where never-sold stays unknown and a sale under a day ago is fast."""
    out = V.fsn_classify(_built_products(spark, folder), _built_sales(spark, folder), zero_is_idle=False)
    return out.select("row_id", "sku", "days_since_last_sale", "fsn_status")


FSN_CLASSIFY_TEXTBOOK_SQL = f"""
WITH {BUILD_SALES_CTE}, {BUILD_PRODUCTS_CTE}, {_FSN_CTE}
SELECT p.row_id, p.sku_code AS sku, l.days AS days_since_last_sale,
       CASE WHEN l.days IS NULL THEN 'Non-moving' WHEN l.days <= 30 THEN 'Fast-moving'
            WHEN l.days <= 90 THEN 'Slow-moving' ELSE 'Non-moving' END AS fsn_status
FROM products p LEFT JOIN last l ON p.sku_code = l.sku
"""


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per SKU and calendar month of the order-level sales."""
    return V.monthly_demand(_built_sales(spark, folder))


MONTHLY_DEMAND_SQL = f"""
WITH {BUILD_SALES_CTE}
SELECT sku, {month('date')} AS month, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty
FROM sales WHERE date IS NOT NULL GROUP BY ALL
"""

_MONTHS_CTE = """
bounds AS (
  SELECT CAST(min(date) AS DATE) AS f, CAST(max(date) AS DATE) AS l FROM sales WHERE date IS NOT NULL
), months AS (
  SELECT strftime(m, '%Y-%m') AS month
  FROM bounds, generate_series(
      CAST(CASE WHEN {keep} OR day(f) = 1 THEN date_trunc('month', f)
                ELSE date_trunc('month', f) + INTERVAL 1 MONTH END AS TIMESTAMP),
      CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)
), skus AS (SELECT DISTINCT sku FROM sales
), md AS (
  SELECT sku, strftime(date, '%Y-%m') AS month, coalesce(sum(qty), 0) AS qty
  FROM sales WHERE date IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT s.sku, m.month, CAST(coalesce(md.qty, 0) AS BIGINT) AS qty
  FROM skus s CROSS JOIN months m LEFT JOIN md ON md.sku = s.sku AND md.month = m.month
)"""


def densify_months(spark: SparkSession, folder: str) -> DataFrame:
    """Every SKU x every month of the range, zero-filled; a partial first month is dropped."""
    return V.densify_months(_built_sales(spark, folder))


DENSIFY_MONTHS_SQL = f"""
WITH {BUILD_SALES_CTE}, {_MONTHS_CTE.format(keep='false')}
SELECT sku, month, qty FROM grid
"""


def densify_months_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """As densify_months, keeping the first month even when the data starts after its 1st."""
    return V.densify_months(_built_sales(spark, folder), keep_partial_first=True)


DENSIFY_MONTHS_KEEP_FIRST_SQL = f"""
WITH {BUILD_SALES_CTE}, {_MONTHS_CTE.format(keep='true')}
SELECT sku, month, qty FROM grid
"""


def pivot_months(spark: SparkSession, folder: str) -> DataFrame:
    """One row per SKU, one quantity column per month of the range, ascending."""
    return V.pivot_months(_built_sales(spark, folder))


PIVOT_MONTHS_SQL = f"""
WITH {BUILD_SALES_CTE}, {_MONTHS_CTE.format(keep='false')}, g AS (SELECT sku, month, CAST(qty AS DOUBLE) AS qty FROM grid)
PIVOT g ON month USING first(qty) GROUP BY sku
"""


def build_sku_xyz(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write the demand table, one column per month, and return each SKU's figures without the months.

    The mean counts the deviation as one more value.
    """
    stored = L.store_table(P.build_sku_xyz_table(_built_sales(spark, folder)), "sku_analysis_xyz", database)
    months = stored.columns[1:-4]
    total = F.aggregate(F.array(*months).cast("array<double>"), F.lit(0.0), lambda a, b: a + b)
    return stored.select(
        "sku", F.lit(len(months)).alias("n_months"), total.cast("long").alias("total_qty"),
        "std", "mean", "cv", F.col("XYZ").alias("xyz"),
    )


_XYZ_SQL = """
WITH {sales}, {months}, st AS (
  SELECT sku, CAST(count(*) AS INTEGER) AS n_months, CAST(sum(qty) AS BIGINT) AS total_qty,
         stddev_samp(qty) AS std
  FROM grid GROUP BY sku
), mm AS (
  SELECT *, {mean} AS mean FROM st
), cv AS (
  SELECT *, CASE WHEN std IS NULL THEN 0.0 WHEN mean = 0 AND std = 0 THEN 0.0
                 WHEN mean = 0 THEN 'Infinity'::DOUBLE ELSE std / mean END AS cv
  FROM mm
)
SELECT sku, n_months, total_qty, std, mean, cv,
       CASE WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz
FROM cv
"""

BUILD_SKU_XYZ_SQL = _XYZ_SQL.format(
    sales=BUILD_SALES_CTE,
    months=_MONTHS_CTE.format(keep="false"),
    mean="CASE WHEN std IS NULL THEN total_qty / n_months ELSE (total_qty + std) / (n_months + 1) END",
)


def xyz_classify_textbook(spark: SparkSession, folder: str) -> DataFrame:
    """Demand variability per SKU with the textbook mean total / months."""
    return P.build_sku_xyz(_built_sales(spark, folder), mean_includes_std=False)


XYZ_CLASSIFY_TEXTBOOK_SQL = _XYZ_SQL.format(
    sales=BUILD_SALES_CTE, months=_MONTHS_CTE.format(keep="false"), mean="total_qty / n_months"
)


def fsn_xyz_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Products and stock per (movement class, demand class)."""
    sales = _built_sales(spark, folder)
    stock = P.build_stock_fns(_built_products(spark, folder), sales)
    xyz = P.build_sku_xyz(sales).select("sku", "xyz")
    return (
        stock.join(xyz, "sku", "left")
        .groupBy("fsn_status", "xyz")
        .agg(F.count("*").alias("products"), F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("stock"))
    )


FSN_XYZ_MATRIX_SQL = f"""
WITH {BUILD_SALES_CTE}, {BUILD_PRODUCTS_CTE}, {_FSN_CTE}, {_MONTHS_CTE.format(keep='false')}, st AS (
  SELECT sku, count(*) AS n, sum(qty) AS total, stddev_samp(qty) AS std FROM grid GROUP BY sku
), xyz AS (
  SELECT sku, CASE WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz
  FROM (SELECT sku, CASE WHEN std IS NULL THEN 0.0
                         WHEN (total + std) / (n + 1) = 0 AND std = 0 THEN 0.0
                         WHEN (total + std) / (n + 1) = 0 THEN 'Infinity'::DOUBLE
                         ELSE std / ((total + std) / (n + 1)) END AS cv FROM st)
), fsn AS (
  SELECT p.sku_code AS sku, p.stock,
         CASE WHEN coalesce(l.days, 0) = 0 THEN 'Non-moving' WHEN l.days <= 30 THEN 'Fast-moving'
              WHEN l.days <= 90 THEN 'Slow-moving' ELSE 'Non-moving' END AS fsn_status
  FROM products p LEFT JOIN last l ON p.sku_code = l.sku
)
SELECT fsn.fsn_status, xyz.xyz, count(*) AS products, CAST(coalesce(sum(fsn.stock), 0) AS BIGINT) AS stock
FROM fsn LEFT JOIN xyz ON fsn.sku = xyz.sku GROUP BY ALL
"""


def fsn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products, distinct SKUs, stock and lower-median days per movement class."""
    stock = _stock(spark, folder)
    return stock.groupBy("fsn_status").agg(
        F.count("*").alias("products"),
        F.count_distinct("sku").alias("skus"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("stock"),
        # Lower median: the value at position ceil(n / 2) in ascending order.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days_since_last_sale)").cast("long").alias("median_days"),
    )


FSN_SUMMARY_SQL = f"""
WITH {BUILD_SALES_CTE}, {BUILD_PRODUCTS_CTE}, {_FSN_CTE}, fsn AS (
  SELECT p.sku_code AS sku, p.stock, coalesce(l.days, 0) AS d
  FROM products p LEFT JOIN last l ON p.sku_code = l.sku
), cls AS (
  SELECT *, CASE WHEN d = 0 THEN 'Non-moving' WHEN d <= 30 THEN 'Fast-moving'
                 WHEN d <= 90 THEN 'Slow-moving' ELSE 'Non-moving' END AS fsn_status FROM fsn
)
SELECT fsn_status, count(*) AS products, count(DISTINCT sku) AS skus,
       CAST(coalesce(sum(stock), 0) AS BIGINT) AS stock,
       CAST(quantile_disc(d, 0.5) AS BIGINT) AS median_days
FROM cls GROUP BY fsn_status
"""


def top_skus_per_month(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The best-selling SKUs by units in each month, ties at the boundary kept.

    `rank() <= top` runs as a window group limit, applied before the shuffle
    as well, so each month's many SKUs are cut down to the leaders early.
    """
    md = V.monthly_demand(_built_sales(spark, folder))
    w = Window.partitionBy("month").orderBy(F.col("qty").desc())
    return (
        md.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= top)
        .select("month", "sku", "qty", F.col("rank").cast("int"))
    )


TOP_SKUS_PER_MONTH_SQL = f"""
WITH {BUILD_SALES_CTE}, md AS (
  SELECT sku, {month('date')} AS month, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty
  FROM sales WHERE date IS NOT NULL GROUP BY ALL
), r AS (
  SELECT month, sku, qty, CAST(rank() OVER (PARTITION BY month ORDER BY qty DESC) AS INTEGER) AS rank FROM md
)
SELECT * FROM r WHERE rank <= 5
"""


def fsn_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Products, stock and SKUs per seller shop and movement class, the shop from each row's workbook."""
    stock = _stock(spark, folder)
    books = read_table(spark, folder, "workbooks").select("file_id", "shop")
    return (
        stock.join(books, "file_id", "left")
        .groupBy("shop", "fsn_status")
        .agg(
            F.count("*").alias("products"),
            F.count_distinct("sku").alias("skus"),
            F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("stock"),
        )
    )


FSN_BY_SHOP_SQL = f"""
WITH {BUILD_SALES_CTE}, {BUILD_PRODUCTS_CTE}, {_FSN_CTE}, fsn AS (
  SELECT p.file_id, p.sku_code AS sku, p.stock,
         CASE WHEN coalesce(l.days, 0) = 0 THEN 'Non-moving' WHEN l.days <= 30 THEN 'Fast-moving'
              WHEN l.days <= 90 THEN 'Slow-moving' ELSE 'Non-moving' END AS fsn_status
  FROM products p LEFT JOIN last l ON p.sku_code = l.sku
)
SELECT w.shop, fsn.fsn_status, count(*) AS products, count(DISTINCT fsn.sku) AS skus,
       CAST(coalesce(sum(fsn.stock), 0) AS BIGINT) AS stock
FROM fsn LEFT JOIN workbooks w ON fsn.file_id = w.file_id GROUP BY ALL
"""


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Days that each catalogue SKU's stock lasts at the pace of the last 90 days, for reordering."""
    return V.stock_cover(read_table(spark, folder, "product_sheet"), _built_sales(spark, folder))


STOCK_COVER_SQL = f"""
WITH {BUILD_SALES_CTE}, catalogue AS (
  SELECT upper({strip_sql('sku_code')}) AS sku, stock FROM product_sheet WHERE {strip_sql('sku_code')} <> ''
  QUALIFY row_number() OVER (PARTITION BY upper({strip_sql('sku_code')}) ORDER BY row_id DESC) = 1
), sold AS (
  SELECT upper({strip_sql('sku')}) AS sku, sum(qty) AS qty FROM sales
  WHERE date >= TIMESTAMP '2023-10-03 00:00:00' AND date < TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1
)
SELECT sku, stock, CAST(coalesce(qty, 0) AS BIGINT) AS sold_90d,
       CASE WHEN qty > 0 AND stock IS NOT NULL THEN 90.0 * CAST(greatest(stock, 0) AS DOUBLE) / qty END AS cover_days
FROM catalogue LEFT JOIN sold USING (sku)
"""

"""Jobs that clean the Product and Sales sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.text import null_to_empty, texts_to_empty
from sellerlens.jobs.sqltext import BUILD_PRODUCTS_CTE, BUILD_SALES_CTE, strip
from sellerlens.operators import cleaning as C
from sellerlens.plans import loading as L
from sellerlens.plans import tables as P
from sellerlens.sources.tables import read_table


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_sheet")


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_rows")


# --------------------------------------------------------------------------


def fill_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Product sheet with null text cells as ''; numbers keep their nulls."""
    p = C.fill_blanks(_products(spark, folder))
    return p.select("row_id", "sku_code", "design_no", "category", "color", "size", "stock", "price")


FILL_BLANKS_SQL = """
SELECT row_id, coalesce(sku_code, '') AS sku_code, coalesce(design_no, '') AS design_no,
       coalesce(category, '') AS category, coalesce(color, '') AS color, coalesce(size, '') AS size, stock, price
FROM product_sheet
"""


def dependency_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Designs whose colour or category has more than one non-empty value."""
    return C.dependency_conflicts(_products(spark, folder))


DEPENDENCY_CONFLICTS_SQL = """
WITH cells AS (
  SELECT coalesce(design_no, '') AS design_no, 'color' AS column_name, coalesce(color, '') AS value FROM product_sheet
  UNION ALL
  SELECT coalesce(design_no, ''), 'category', coalesce(category, '') FROM product_sheet
)
SELECT design_no, column_name, list_sort(list(DISTINCT value)) AS value_list
FROM cells WHERE value <> ''
GROUP BY design_no, column_name
HAVING count(DISTINCT value) > 1
"""


def first_complete_row(spark: SparkSession, folder: str) -> DataFrame:
    """Per design, the first row in sheet order with both colour and category."""
    return C.first_complete_row(_products(spark, folder))


FIRST_COMPLETE_ROW_SQL = """
SELECT coalesce(design_no, '') AS design_no, min(row_id) AS donor_row_id,
       arg_min(color, row_id) AS color, arg_min(category, row_id) AS category
FROM product_sheet
WHERE coalesce(color, '') <> '' AND coalesce(category, '') <> ''
GROUP BY 1
"""


def size_from_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, with blank ones taken from the last '-' token of the SKU code."""
    p = texts_to_empty(_products(spark, folder).select("row_id", "sku_code", "size"))
    return C.size_from_sku(p).select("row_id", "size")


SIZE_FROM_SKU_SQL = f"""
SELECT row_id,
       CASE WHEN {strip("coalesce(size, '')")} = '' THEN (string_split(coalesce(sku_code, ''), '-'))[-1]
            ELSE size END AS size
FROM product_sheet
"""


def fill_from_group(spark: SparkSession, folder: str) -> DataFrame:
    """Colour and category filled from each design's donor row, conflicting designs skipped."""
    p = texts_to_empty(_products(spark, folder).select("row_id", "design_no", "color", "category"))
    return C.fill_from_group(p).select("row_id", "design_no", "color", "category")


FILL_FROM_GROUP_SQL = f"""
WITH p1 AS (
  SELECT row_id, coalesce(design_no, '') AS design_no, coalesce(color, '') AS color,
         coalesce(category, '') AS category
  FROM product_sheet
), info AS (
  SELECT design_no,
         arg_min(color, row_id) FILTER (WHERE color <> '' AND category <> '') AS d_color,
         arg_min(category, row_id) FILTER (WHERE color <> '' AND category <> '') AS d_category,
         count(*) FILTER (WHERE color <> '' AND category <> '') AS n_complete,
         (count(DISTINCT color) FILTER (WHERE color <> '') > 1)
           OR (count(DISTINCT category) FILTER (WHERE category <> '') > 1) AS conflict
  FROM p1 GROUP BY design_no
)
SELECT p1.row_id, p1.design_no,
       CASE WHEN {strip('p1.color')} = '' AND i.n_complete > 0 AND NOT i.conflict THEN i.d_color
            ELSE p1.color END AS color,
       CASE WHEN {strip('p1.category')} = '' AND i.n_complete > 0 AND NOT i.conflict THEN i.d_category
            ELSE p1.category END AS category
FROM p1 JOIN info i ON p1.design_no = i.design_no
"""


def flag_bad_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows whose SKU code is empty or repeated."""
    return C.flag_bad_keys(_products(spark, folder))


FLAG_BAD_KEYS_SQL = """
WITH p AS (SELECT row_id, coalesce(sku_code, '') AS sku_code FROM product_sheet),
c AS (SELECT sku_code, count(*) AS copies FROM p GROUP BY sku_code)
SELECT p.row_id, p.sku_code, CASE WHEN p.sku_code = '' THEN 'empty' ELSE 'repeated' END AS reason, c.copies
FROM p JOIN c USING (sku_code)
WHERE p.sku_code = '' OR c.copies > 1
"""


def recover_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Per design with an empty SKU: distinct sold SKUs containing the design number."""
    return C.recover_sku(_products(spark, folder), _sales(spark, folder))


RECOVER_SKU_SQL = """
WITH des AS (
  SELECT coalesce(design_no, '') AS design_no, min(row_id) AS first_empty_row_id
  FROM product_sheet WHERE coalesce(sku_code, '') = '' GROUP BY 1
), sold AS (SELECT DISTINCT coalesce(sku, '') AS s FROM sale_rows)
SELECT d.design_no, d.first_empty_row_id, count(s.s) AS n_matches,
       CASE WHEN count(s.s) = 1 THEN min(s.s) END AS match
FROM des d LEFT JOIN sold s ON contains(s.s, d.design_no)
GROUP BY d.design_no, d.first_empty_row_id
"""


def recover_sku_regex(spark: SparkSession, folder: str) -> DataFrame:
    """As recover_sku, with the design number read as a regular expression."""
    return C.recover_sku(_products(spark, folder), _sales(spark, folder), match="regex")


def repair_sku_codes(spark: SparkSession, folder: str) -> DataFrame:
    """SKU codes repaired with the table-wide cascade."""
    p = C.fill_blanks(_products(spark, folder))
    return C.repair_sku_codes(p, _sales(spark, folder), cascade=True).select("row_id", "sku_code")


REPAIR_SKU_CODES_SQL = """
WITH p2 AS (
  SELECT row_id, coalesce(sku_code, '') AS sku_code, coalesce(design_no, '') AS design_no,
         coalesce(category, '') AS category, coalesce(color, '') AS color, coalesce(size, '') AS size
  FROM product_sheet
), sold AS (
  SELECT DISTINCT coalesce(sku, '') AS s FROM sale_rows
), des AS (
  SELECT design_no, min(row_id) AS pos FROM p2 WHERE sku_code = '' GROUP BY design_no
), rec AS (
  SELECT d.design_no, d.pos, count(s.s) AS n, min(s.s) AS m
  FROM des d LEFT JOIN sold s ON contains(s.s, d.design_no)
  GROUP BY d.design_no, d.pos
), dup AS (
  SELECT sku_code FROM p2 GROUP BY sku_code HAVING count(*) > 1
), kk AS (
  SELECT min(pos) AS k FROM rec WHERE n <> 1
)
SELECT p2.row_id,
       CASE
         WHEN kk.k IS NULL THEN CASE WHEN p2.sku_code = '' THEN r.m ELSE p2.sku_code END
         WHEN p2.sku_code = '' AND r.pos < kk.k AND r.n = 1 AND r.m NOT IN (SELECT sku_code FROM dup) THEN r.m
         WHEN p2.sku_code = '' OR p2.sku_code IN (SELECT sku_code FROM dup)
           THEN p2.design_no || '-' || p2.category || '-' || p2.color || '-' || p2.size
         ELSE p2.sku_code END AS sku_code
FROM p2 LEFT JOIN rec r ON p2.design_no = r.design_no CROSS JOIN kk
"""


def repair_sku_codes_per_design(spark: SparkSession, folder: str) -> DataFrame:
    """SKU codes repaired design by design; repeated codes always rebuilt."""
    p = C.fill_blanks(_products(spark, folder))
    return C.repair_sku_codes(p, _sales(spark, folder), cascade=False).select("row_id", "sku_code")


REPAIR_SKU_CODES_PER_DESIGN_SQL = """
WITH p2 AS (
  SELECT row_id, coalesce(sku_code, '') AS sku_code, coalesce(design_no, '') AS design_no,
         coalesce(category, '') AS category, coalesce(color, '') AS color, coalesce(size, '') AS size
  FROM product_sheet
), sold AS (
  SELECT DISTINCT coalesce(sku, '') AS s FROM sale_rows
), des AS (
  SELECT design_no FROM p2 WHERE sku_code = '' GROUP BY design_no
), rec AS (
  SELECT d.design_no, count(s.s) AS n, min(s.s) AS m
  FROM des d LEFT JOIN sold s ON contains(s.s, d.design_no)
  GROUP BY d.design_no
), dup AS (
  SELECT sku_code FROM p2 GROUP BY sku_code HAVING count(*) > 1
)
SELECT p2.row_id,
       CASE
         WHEN p2.sku_code = '' AND r.n = 1 THEN r.m
         WHEN p2.sku_code = '' OR p2.sku_code IN (SELECT sku_code FROM dup)
           THEN p2.design_no || '-' || p2.category || '-' || p2.color || '-' || p2.size
         ELSE p2.sku_code END AS sku_code
FROM p2 LEFT JOIN rec r ON p2.design_no = r.design_no
"""


def normalize_products(spark: SparkSession, folder: str) -> DataFrame:
    """SKU code and size stripped and upper-cased; sizes outside the raw domain become FREE."""
    p = texts_to_empty(_products(spark, folder).select("row_id", "sku_code", "size"))
    return C.normalize_products(p).select("row_id", "sku_code", "size")


NORMALIZE_PRODUCTS_SQL = f"""
WITH p AS (SELECT row_id, coalesce(sku_code, '') AS sku_code, coalesce(size, '') AS size FROM product_sheet),
dom AS (SELECT DISTINCT size AS d FROM p)
SELECT row_id, upper({strip('sku_code')}) AS sku_code,
       CASE WHEN upper({strip('size')}) IN (SELECT d FROM dom) THEN upper({strip('size')}) ELSE 'FREE' END AS size
FROM p
"""


def build_products(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write the repaired product table; log conflicting designs and empty or repeated SKU codes."""
    products = _products(spark, folder)
    L.report_product_problems(products)
    return L.store_table(P.build_products(products, _sales(spark, folder)), "products", database)


BUILD_PRODUCTS_SQL = f"""
WITH {BUILD_PRODUCTS_CTE}
SELECT * FROM products
"""


def fill_single_value(spark: SparkSession, folder: str) -> DataFrame:
    """Currency per sale row, blanks filled when exactly one currency occurs; warns when several do."""
    s = _sales(spark, folder).select("row_id", null_to_empty("currency").alias("currency"))
    C.warn_on_several_values(C.single_value_stats(s).first())
    return C.fill_single_value(s, "currency")


FILL_SINGLE_VALUE_SQL = f"""
WITH s AS (SELECT row_id, coalesce(currency, '') AS currency FROM sale_rows),
v AS (SELECT count(DISTINCT currency) AS n, min(currency) AS only_value FROM s WHERE {strip('currency')} <> '')
SELECT row_id, CASE WHEN {strip('currency')} = '' AND v.n = 1 THEN v.only_value ELSE currency END AS currency
FROM s, v
"""


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest row per order ID and how many rows the rule removes."""
    s = _sales(spark, folder).select("row_id", "order_id", "date")
    kept = C.latest_per_key(s, "order_id", "date", "row_id")
    removed = s.select(F.count("*")).scalar() - kept.select(F.count("*")).scalar()
    return kept.select("order_id", "row_id", "date", removed.cast("long").alias("removed_rows"))


LATEST_PER_KEY_SQL = """
WITH s AS (SELECT row_id, coalesce(order_id, '') AS order_id, date FROM sale_rows),
kept AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY date DESC NULLS LAST, row_id) = 1
)
SELECT order_id, row_id, date, (SELECT count(*) FROM s) - (SELECT count(*) FROM kept) AS removed_rows FROM kept
"""


def build_sales(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write the order-level sales table; log the rows removed and warn when several currencies occur."""
    rows = _sales(spark, folder)
    L.report_currencies(rows)
    stored = L.store_table(P.build_sales(rows).select(*P.SALES_COLUMNS), "sales", database)
    L.report_removed_rows(rows, stored.count())
    return stored


BUILD_SALES_SQL = f"""
WITH {BUILD_SALES_CTE}
SELECT row_id, file_id, sheet_row, order_id, date, sku, qty, amount, currency, customer_id, status FROM sales
"""


def split_address(spark: SparkSession, folder: str) -> DataFrame:
    """Country, state and city of every sale row's address."""
    s = _sales(spark, folder).select("row_id", "address")
    return C.split_address(s).select("row_id", "country", "state", "city")


SPLIT_ADDRESS_SQL = f"""
WITH a AS (SELECT row_id, string_split(coalesce(address, ''), ',') AS p FROM sale_rows)
SELECT row_id, {strip('p[-1]')} AS country,
       CASE WHEN len(p) >= 2 THEN {strip('p[-2]')} END AS state,
       CASE WHEN len(p) > 2 THEN {strip("array_to_string(p[1:len(p) - 2], ',')")} ELSE '' END AS city
FROM a
"""

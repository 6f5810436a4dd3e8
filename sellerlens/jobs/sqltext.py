"""Shared SQL fragments (DuckDB dialect) for the checking statements."""

# Leading/trailing white space as Python's str.strip sees it: ASCII space
# characters, Unicode separators (no-break space included), VT, NEL and the
# four ASCII separators.
WS = r"[\s\pZ\x{0B}\x{85}\x{1C}-\x{1F}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def whole_days(ts: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {ts}, TIMESTAMP '2024-01-01 00:00:00') / 86400000000.0) AS BIGINT)"


def month(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"


# Order-level sales: null text as '', lone currency filled, latest row per order.
BUILD_SALES_CTE = f"""
s0 AS (
  SELECT row_id, file_id, sheet_row, coalesce(order_id, '') AS order_id, date, coalesce(sku, '') AS sku,
         qty, amount, coalesce(currency, '') AS currency, customer_id, coalesce(status, '') AS status
  FROM sale_rows
), cur AS (
  SELECT count(DISTINCT currency) AS n, min(currency) AS only_value FROM s0 WHERE {strip('currency')} <> ''
), s1 AS (
  SELECT row_id, file_id, sheet_row, order_id, date, sku, qty, amount,
         CASE WHEN {strip('currency')} = '' AND cur.n = 1 THEN cur.only_value ELSE currency END AS currency,
         customer_id, status
  FROM s0, cur
), sales AS (
  SELECT * FROM s1
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY date DESC NULLS LAST, row_id) = 1
)"""

# Repaired products, following the same steps as the Spark builder.
BUILD_PRODUCTS_CTE = f"""
p0 AS (
  SELECT row_id, file_id, sheet_row, coalesce(sku_code, '') AS sku_code, coalesce(design_no, '') AS design_no,
         coalesce(category, '') AS category, coalesce(color, '') AS color, coalesce(size, '') AS size, stock, price
  FROM product_sheet
), dom AS (
  SELECT DISTINCT size AS d FROM p0
), p1 AS (
  SELECT row_id, file_id, sheet_row, sku_code, design_no, category, color,
         CASE WHEN {strip('size')} = '' THEN (string_split(sku_code, '-'))[-1] ELSE size END AS size, stock, price
  FROM p0
), info AS (
  SELECT design_no,
         arg_min(color, row_id) FILTER (WHERE color <> '' AND category <> '') AS d_color,
         arg_min(category, row_id) FILTER (WHERE color <> '' AND category <> '') AS d_category,
         count(*) FILTER (WHERE color <> '' AND category <> '') AS n_complete,
         (count(DISTINCT color) FILTER (WHERE color <> '') > 1)
           OR (count(DISTINCT category) FILTER (WHERE category <> '') > 1) AS conflict
  FROM p1 GROUP BY design_no
), p2 AS (
  SELECT p1.row_id, p1.file_id, p1.sheet_row, p1.sku_code, p1.design_no,
         CASE WHEN {strip('p1.category')} = '' AND i.n_complete > 0 AND NOT i.conflict THEN i.d_category
              ELSE p1.category END AS category,
         CASE WHEN {strip('p1.color')} = '' AND i.n_complete > 0 AND NOT i.conflict THEN i.d_color
              ELSE p1.color END AS color,
         p1.size, p1.stock, p1.price
  FROM p1 JOIN info i ON p1.design_no = i.design_no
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
), p3 AS (
  SELECT p2.row_id, p2.file_id, p2.sheet_row,
         CASE
           WHEN kk.k IS NULL THEN CASE WHEN p2.sku_code = '' THEN r.m ELSE p2.sku_code END
           WHEN p2.sku_code = '' AND r.pos < kk.k AND r.n = 1 AND r.m NOT IN (SELECT sku_code FROM dup) THEN r.m
           WHEN p2.sku_code = '' OR p2.sku_code IN (SELECT sku_code FROM dup)
             THEN p2.design_no || '-' || p2.category || '-' || p2.color || '-' || p2.size
           ELSE p2.sku_code END AS sku_code,
         p2.design_no, p2.category, p2.color, p2.size, p2.stock, p2.price
  FROM p2 LEFT JOIN rec r ON p2.design_no = r.design_no CROSS JOIN kk
), products AS (
  SELECT row_id, file_id, sheet_row, upper({strip('sku_code')}) AS sku_code, design_no, category, color,
         CASE WHEN upper({strip('size')}) IN (SELECT d FROM dom) THEN upper({strip('size')}) ELSE 'FREE' END AS size,
         stock, price
  FROM p3
)"""

# Raw RFM over all sale rows with a customer and a date.
RFM_CTE = f"""
rfm AS (
  SELECT customer_id, {whole_days('max(date)')} AS recency,
         count(DISTINCT coalesce(order_id, '')) AS frequency,
         coalesce(sum(amount), 0.0) AS monetary
  FROM sale_rows WHERE customer_id IS NOT NULL AND date IS NOT NULL
  GROUP BY customer_id
)"""

"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.text import blank, strip

#: SKUs of one order that are paired in one piece of work.
TOGETHER = 200


def order_items(sales: DataFrame) -> DataFrame:
    """The distinct (order_id, sku) of all sale rows, SKUs without outer white space and in upper case."""
    named = sales.where(~blank("sku") & ~blank("order_id"))
    return named.select("order_id", F.upper(strip("sku")).alias("sku")).distinct()


def pairs_within_orders(items: DataFrame, together: int = TOGETHER) -> DataFrame:
    """(sku_a, sku_b) for every order and two of its SKUs, sku_a first in code point order.

    An order of more than `together` SKUs is cut into parts by a hash of the SKU, and each two parts
    (and each part with itself) meet under a key of their own, so no task pairs a whole large order.
    """
    sizes = items.groupBy("order_id").agg(F.ceil(F.count("*") / together).alias("parts")).withColumnRenamed("order_id", "_order")
    part = F.pmod(F.xxhash64("sku"), F.col("parts"))
    parts = items.join(sizes, F.col("order_id") == F.col("_order")).groupBy("order_id", "parts", part.alias("part")).agg(
        F.collect_list("sku").alias("skus"))
    met = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).groupBy(
        "order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    ).agg(F.min_by("skus", "part").alias("a"), F.max_by("skus", "part").alias("b"), F.count("*").alias("n"))
    inside = F.col("low") == F.col("high")
    # Two parts meet only if both hold SKUs.
    both = met.where(F.when(inside, F.size("a") > 1).otherwise(F.col("n") == 2)).select(inside.alias("inside"), F.explode("a").alias("x"), "b")
    pairs = both.select("inside", "x", F.explode("b").alias("y")).where(~F.col("inside") | (F.col("x") < F.col("y")))
    return pairs.select(F.least("x", "y").alias("sku_a"), F.greatest("x", "y").alias("sku_b"))


def bought_together(sales: DataFrame, together: int = TOGETHER) -> DataFrame:
    """(sku_a, sku_b, orders, orders_a, orders_b, lift) for all SKUs that share an order.

    An order holds a SKU once, however often its lines are repeated. Lift compares the shared orders
    with those expected if both SKUs were bought independently. Rows without an order or a SKU are left out.
    """
    items = order_items(sales)
    each = items.groupBy("sku").agg(F.count("*").alias("n"))
    total = items.agg(F.count_distinct("order_id")).scalar()
    shared = pairs_within_orders(items, together).groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    counted = shared.join(each.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a").join(
        each.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))

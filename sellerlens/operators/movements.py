"""Customers' rule-based segments as they stood at several times, and the moves between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.dates import whole_days_between
from sellerlens.functions.text import null_to_empty
from sellerlens.operators.customers import rule_segment
from sellerlens.operators.ranking import rank_by_value


def rfm_at(sales: DataFrame, times: Sequence[str]) -> DataFrame:
    """(as_of, customer_id, recency, frequency, monetary) at midnight of each of the ascending days `times`.

    Only rows dated before a time count for it. The sales are read once: each row adds to the first
    time after it, and later times take running totals of these sums. An order counts from its first
    row on; monetary totals are exact decimals.
    """
    days = F.array(*[F.lit(t).cast("date") for t in times])
    step = F.size(F.filter(days, lambda d: d.cast("timestamp_ntz") <= F.col("date")))
    rows = sales.where("customer_id IS NOT NULL AND date IS NOT NULL").withColumn("step", step).where(F.col("step") < len(times))
    order = ["customer_id", null_to_empty("order_id").alias("order_id")]
    by_order = rows.groupBy(*order, "step").agg(F.max("date").alias("last"), F.sum(F.col("amount").try_cast("decimal(24,6)")).alias("spent"))
    first = F.min("step").over(Window.partitionBy("customer_id", "order_id"))
    added = by_order.withColumn("new", (F.col("step") == first).cast("long")).groupBy("customer_id", "step").agg(
        F.max("last").alias("last"), F.sum("spent").alias("spent"), F.sum("new").alias("new"))
    held = added.withColumn("at", F.explode(F.sequence("step", F.lit(len(times) - 1)))).groupBy("customer_id", "at").agg(
        F.max("last").alias("last"), F.coalesce(F.sum("spent"), F.lit(0)).alias("monetary"), F.sum("new").alias("frequency"))
    as_of = F.element_at(days, F.col("at") + 1)
    return held.select(as_of.alias("as_of"), "customer_id", whole_days_between("last", as_of.cast("timestamp_ntz")).alias("recency"), "frequency", "monetary")


def segments_at(metrics: DataFrame) -> DataFrame:
    """(as_of, customer_id, segment): the rule-based segment among the customers known at each time."""
    better = {"r": -F.col("recency"), "f": F.col("frequency"), "m": F.col("monetary")}
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("double").alias("value")) for k, v in better.items()]))
    long = metrics.select("as_of", "customer_id", values.alias("e")).select("as_of", "customer_id", "e.*")
    sizes = metrics.groupBy("as_of").agg(F.count("*").alias("n"))
    ranked = rank_by_value(long, "value", "p", group_cols=["as_of", "measure"]).join(sizes, "as_of")
    score = F.least(F.ceil(5 * F.col("p") / F.col("n")), F.lit(5))
    scores = ranked.groupBy("as_of", "customer_id").agg(*[F.max(F.when(F.col("measure") == k, score)).alias(k) for k in better])
    return scores.select("as_of", "customer_id", rule_segment(F.col("r"), F.col("f"), F.col("m")).alias("segment"))


def segment_moves(sales: DataFrame, times: Sequence[str]) -> DataFrame:
    """(as_of, from_segment, to_segment, customers): moves since the time before, those who stay included.

    from_segment is null for customers without an earlier dated row.
    """
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("as_of"))
    moved = segments_at(rfm_at(sales, times)).withColumn("from_segment", before)
    return moved.groupBy("as_of", "from_segment", F.col("segment").alias("to_segment")).agg(F.count("*").alias("customers"))

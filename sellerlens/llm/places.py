"""Places of rows in a global order, without moving a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sellerlens.session import checkpoint_root


def with_places(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """Adds `place`, from 0, within the group by the given order, and `total`, the group's rows.

    Rows are range-sorted over all partitions, so a group that holds most rows spreads over many.
    A row's place is its place in its partition plus the group's rows in earlier partitions. The
    group column must not be null.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = dealt.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint()
    runs = dealt.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("total"))
    return dealt.join(runs, [group, "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")

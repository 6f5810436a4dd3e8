"""Amounts in one currency, by the exchange rate of each sale's day."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.text import blank, strip

log = logging.getLogger(__name__)


def currency_code(c: str) -> Column:
    """The currency without outer white space, in upper case; null if nothing is left."""
    return F.when(~blank(c), F.upper(strip(c)))


def daily_rates(rates: DataFrame, until: Column) -> DataFrame:
    """(currency, day, rate) for every day from a currency's first rate to `until`.

    A day without a rate has that of the latest earlier one. Of several for one day the highest
    rate_id counts; rates that are not finite and above 0 are ignored.
    """
    usable = rates.where((F.col("rate") > 0) & (F.col("rate") < float("inf"))).withColumn("currency", currency_code("currency"))
    last = usable.where("currency IS NOT NULL").groupBy("currency", "date").agg(F.max_by("rate", "rate_id").alias("rate"))
    following = F.lead("date").over(Window.partitionBy("currency").orderBy("date"))
    held = last.withColumn("end", F.coalesce(F.date_sub(following, 1), F.greatest("date", until)))
    return held.select("currency", F.explode(F.sequence("date", "end")).alias("day"), "rate")


def converted_amounts(sales: DataFrame, rates: DataFrame, home: str = "VND") -> DataFrame:
    """(source, row_id, currency, rate, amount) of every sale row, the amount in the home currency.

    Blank currencies of a workbook (source, file_id) are filled first if all its others are one and the
    same. Rate and amount are null where the currency or the date is unknown or no rate is early enough.
    Rates meet sales on currency and day, so a currency with many sales is spread over its days.
    """
    written = F.when(~blank("currency"), F.col("currency"))
    only = sales.groupBy("source", "file_id").agg(F.min(written).alias("_low"), F.max(written).alias("_high"))
    only = only.where(F.col("_low") == F.col("_high")).select("source", "file_id", F.col("_low").alias("_only"))
    filled = sales.join(only, ["source", "file_id"], "left").withColumn("currency", F.when(blank("currency"), F.col("_only")).otherwise(F.col("currency")))
    coded = filled.select("source", "row_id", currency_code("currency").alias("currency"), F.to_date("date").alias("day"), "amount")
    latest = sales.agg(F.to_date(F.max("date"))).scalar()
    rate = F.when(F.col("currency") == home, F.lit(1.0)).otherwise(F.col("rate"))
    return coded.join(daily_rates(rates, latest), ["currency", "day"], "left").select(
        "source", "row_id", "currency", rate.alias("rate"), (F.col("amount") * rate).alias("amount"))


def report_missing_rates(converted: DataFrame, sales: DataFrame) -> int:
    """Warns of amounts that could not be converted and returns their number."""
    counts = converted.agg(F.count("amount")).union(sales.agg(F.count("amount"))).collect()
    missing = abs(counts[1][0] - counts[0][0])
    if missing:
        log.warning("amounts without an exchange rate: %d", missing)
    return missing

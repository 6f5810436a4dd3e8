"""Customer analytics: RFM metrics, scaling, profiles, segment names and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.config import AS_OF, CLUSTER_SEGMENT_NAMES
from sellerlens.functions.dates import as_of_literal, whole_days_between
from sellerlens.functions.text import null_to_empty
from sellerlens.operators.cleaning import first_per_key, split_address
from sellerlens.operators.ranking import rank_by_value

RFM_FEATURES = ("recency", "frequency", "monetary")


def rfm_metrics(
    sales: DataFrame,
    as_of: str = AS_OF,
    customer_col: str = "customer_id",
    date_col: str = "date",
    order_col: str = "order_id",
    amount_col: str = "amount",
) -> DataFrame:
    """Per customer: whole days since the last purchase, distinct orders, total amount.

    Rows without a customer or a date are left out. Null order IDs count as
    one order ''. A customer with only null amounts has monetary 0.
    """
    rows = sales.where(F.col(customer_col).isNotNull() & F.col(date_col).isNotNull())
    agg = rows.groupBy(F.col(customer_col).alias("customer_id")).agg(
        F.max(date_col).alias("_last"),
        F.count_distinct(null_to_empty(order_col)).alias("frequency"),
        F.coalesce(F.sum(amount_col), F.lit(0.0)).cast("double").alias("monetary"),
    )
    return agg.select(
        "customer_id",
        whole_days_between("_last", as_of_literal(as_of)).alias("recency"),
        F.col("frequency").cast("long"),
        "monetary",
    )


def standardize(df: DataFrame, features: Sequence[str] = RFM_FEATURES, prefix: str = "z_") -> DataFrame:
    """Z-scores with the population deviation; a constant feature scores 0.

    Means and deviations are one scalar aggregate over the whole table.
    """
    stats = df.agg(
        F.struct(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features])
    ).scalar()
    out = [F.col(c) for c in df.columns if c not in features]
    for c in features:
        sd = stats[f"s_{c}"]
        z = F.when(sd == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(c) - stats[f"m_{c}"], sd))
        out.append(z.alias(f"{prefix}{c}"))
    return df.select(*out)


def cluster_profile(clustered: DataFrame, cluster_col: str = "cluster", features: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """Mean of each feature per cluster, with the mean over all customers on every row.

    Sums and means are decimals until the end, so a cluster whose mean equals
    the overall mean compares as an exact tie, also with fractional amounts.
    """
    per = clustered.groupBy(cluster_col).agg(
        F.count("*").alias("_n"), *[F.sum(F.col(c).cast("decimal(24,6)")).alias(f"_s_{c}") for c in features]
    )

    def mean(total: Column, count: Column) -> Column:
        return (total.cast("decimal(24,6)") / count.cast("decimal(12,0)")).cast("double")

    totals = per.agg(F.struct(F.sum("_n").alias("n"), *[F.sum(f"_s_{c}").alias(c) for c in features])).scalar()
    return per.select(
        F.col(cluster_col).cast("int").alias("cluster"),
        *[mean(F.col(f"_s_{c}"), F.col("_n")).alias(c) for c in features],
        *[mean(totals[c], totals["n"]).alias(f"all_{c}") for c in features],
    )


def segment_name(recent: Column, frequent: Column, high: Column) -> Column:
    expr = None
    for (r, f, m), name in CLUSTER_SEGMENT_NAMES.items():
        cond = (recent == F.lit(r)) & (frequent == F.lit(f)) & (high == F.lit(m))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Others"))


def describe_clusters(profile: DataFrame) -> DataFrame:
    """Label each cluster recent, frequent and high-spend against the overall means.

    Recent means a lower mean recency; ties count as the opposite label.
    """
    recent = F.col("recency") < F.col("all_recency")
    frequent = F.col("frequency") > F.col("all_frequency")
    high = F.col("monetary") > F.col("all_monetary")
    return profile.select(
        "cluster",
        recent.alias("recent"),
        frequent.alias("frequent"),
        high.alias("high_spend"),
        segment_name(recent, frequent, high).alias("segment_name"),
    )


def name_segments(clustered: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Every customer with its cluster and the segment name of that cluster."""
    names = describe_clusters(cluster_profile(clustered, cluster_col)).select("cluster", "segment_name")
    return clustered.select("customer_id", F.col(cluster_col).cast("int").alias("cluster")).join(
        names, "cluster", "left"
    ).select("customer_id", "cluster", "segment_name")


def customer_dimension(
    sales: DataFrame, customer_col: str = "customer_id", order_col: str = "row_id"
) -> DataFrame:
    """One row per customer from its first sale row: buyer type, address and the address split."""
    first = first_per_key(sales.select(order_col, customer_col, "type", "address"), customer_col, order_col)
    dim = first.select(
        F.col(customer_col).alias("customer_id"),
        null_to_empty("type").alias("type"),
        null_to_empty("address").alias("address"),
    )
    return split_address(dim, "address").select("customer_id", "type", "address", "country", "state", "city")


def attach_segment(dimension: DataFrame, segments: DataFrame) -> DataFrame:
    """Add only the segment name, keeping customers that have none."""
    return dimension.join(segments.select("customer_id", "segment_name"), "customer_id", "left")


def rule_segment(r: Column, f: Column, m: Column) -> Column:
    """Seven rule-based segments from 1-5 scores; the first matching rule wins."""
    return (
        F.when((r == 5) & (f == 5) & (m == 5), F.lit("Champions"))
        .when((r >= 4) & (f >= 4), F.lit("Loyal Customers"))
        .when(r == 5, F.lit("New Customers"))
        .when((f >= 3) & (m >= 3), F.lit("Potential Loyalist"))
        .when((r >= 3) & (f <= 2), F.lit("Need Attention"))
        .when((r <= 2) & (f <= 2) & (m <= 2), F.lit("Lost"))
        .otherwise(F.lit("Others"))
    )


def rfm_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Scores 1-5 per measure by quintile of rank, better values scoring higher.

    Customers are ordered so that better comes last (recency descending,
    frequency and monetary ascending); equal values share the lowest
    1-based position p; score = ceil(5 p / n) clipped to 1..5.
    """
    measures = {"r": ("recency", True), "f": ("frequency", False), "m": ("monetary", False)}
    long = rfm.select(
        "customer_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("measure"), (-F.col(c) if desc else F.col(c)).cast("double").alias("v"))
                    for k, (c, desc) in measures.items()
                ]
            )
        ).alias("e"),
    ).select("customer_id", "e.measure", "e.v")
    n = rfm.select(F.count("*")).scalar()
    ranked = rank_by_value(long, "v", "p", group_cols=["measure"])
    score = F.least(F.greatest(F.ceil(F.lit(5) * F.col("p") / n), F.lit(1)), F.lit(5)).cast("tinyint")
    scored = ranked.select("customer_id", "measure", score.alias("score"))
    wide = scored.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("measure") == k, F.col("score"))).alias(f"{k}_score") for k in measures]
    )
    return wide.select(
        "customer_id",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score").cast("int") * 100 + F.col("f_score").cast("int") * 10 + F.col("m_score").cast("int")).alias(
            "rfm_score"
        ),
    )

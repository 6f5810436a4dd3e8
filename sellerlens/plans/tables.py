"""Builders of the six report tables.

Each builder is a pure chain of operators returning a lazy DataFrame; the
order of the steps matters and follows the sheet-repair rules documented
in `sellerlens.operators.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import AS_OF, STATUS_TYPES
from sellerlens.operators import cleaning as C
from sellerlens.operators import customers as R
from sellerlens.operators import inventory as V

SALES_COLUMNS = [
    "row_id", "file_id", "sheet_row", "order_id", "date", "sku", "qty", "amount", "currency", "customer_id", "status",
]


def build_products(
    products: DataFrame,
    sales: DataFrame,
    cascade: bool = True,
    on_conflict: str = "skip",
    match: str = "literal",
) -> DataFrame:
    """Repaired product rows: size, colour and category filled, SKU codes repaired, normalised.

    The size domain is captured from the raw sizes (after nulls become '')
    before anything is filled. Colour and category come from the design's
    first complete row; conflicting designs are skipped (or fail the job
    with `on_conflict='raise'`). Empty or repeated SKU codes are recovered
    from the raw sold SKUs or rebuilt from the filled attributes. Finally
    SKU code and size are stripped and upper-cased, and a size outside the
    domain becomes 'FREE'.
    """
    p = C.fill_blanks(products)
    domain = p.select(F.col("size")).distinct()
    p = C.size_from_sku(p)
    p = C.fill_from_group(p, on_conflict=on_conflict)
    p = C.repair_sku_codes(p, sales, cascade=cascade, match=match)
    return C.normalize_products(p, domain=domain)


def build_sales(sales: DataFrame, tie_col: str = "row_id") -> DataFrame:
    """Order-level sales: nulls in text become '', a lone currency fills blanks, latest row per order.

    Buyer type and address move to the customer table and are dropped here.
    Date ties go to the lowest `tie_col` (sheet order).
    """
    s = C.fill_blanks(sales)
    s = C.fill_single_value(s, "currency")
    s = s.drop("type", "address")
    return C.latest_per_key(s, "order_id", "date", tie_col)


def build_stock_fns(products_built: DataFrame, sales_built: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every repaired product row with days since its SKU last sold and its FSN status."""
    return V.fsn_classify(products_built, sales_built, as_of=as_of)


def build_sku_xyz(sales_built: DataFrame, mean_includes_std: bool = True) -> DataFrame:
    """Per sold SKU: months in range, total, deviation, mean, cv and X/Y/Z class."""
    return V.xyz_classify(sales_built, mean_includes_std=mean_includes_std)


def build_sku_xyz_table(sales_built: DataFrame, mean_includes_std: bool = True) -> DataFrame:
    """The stored XYZ layout: sku, one column per month, std, mean, cv, XYZ."""
    return V.pivot_months(sales_built, with_stats=True, mean_includes_std=mean_includes_std)


def build_status_dim(spark: SparkSession) -> DataFrame:
    """The order-status dimension: each marketplace status and its type."""
    return spark.createDataFrame(list(STATUS_TYPES.items()), "status string, type string")


def build_customer(sales: DataFrame, clusters: DataFrame | None = None, as_of: str = AS_OF) -> DataFrame:
    """Customer dimension with a density-cluster segment name.

    RFM uses every sale row with a customer and a date (duplicates
    included). `clusters` (customer_id, cluster) may be supplied; by default
    customers are clustered with exact hierarchical density clustering on
    their standardised RFM.
    """
    from sellerlens.operators.clustering import density_cluster
    from sellerlens.session import checkpoint_root

    checkpoint_root(sales.sparkSession)
    dim = R.customer_dimension(sales)
    rfm = R.rfm_metrics(sales, as_of=as_of)
    if clusters is None:
        # One RFM table feeds both the clustering and the cluster profiles.
        rfm = rfm.checkpoint(eager=True)
        clusters = density_cluster(R.standardize(rfm))
    # Profiles, their overall means and the names all read this table.
    clustered = rfm.join(clusters.select("customer_id", "cluster"), "customer_id", "inner").checkpoint()
    segments = R.name_segments(clustered)
    return R.attach_segment(dim, segments).select(
        "customer_id", "type", "address", "country", "state", "city", "segment_name"
    )


def build_rfm_table(sales: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """RFM per customer with quintile scores and rule segment, in narrow storage types."""
    rfm = R.rfm_metrics(sales, as_of=as_of)
    scores = R.rfm_quintile_scores(rfm)
    out = rfm.join(scores, "customer_id", "inner")
    return out.select(
        "customer_id",
        F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("int").alias("frequency"),
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        R.rule_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
    )

"""Per-product metrics: revenue and distinct buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate

from tallyworks.functions.measures import percentage
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordered import (
    SlicedOrder,
    with_quantile_band,
    with_running_totals,
)
from tallyworks.plans.lineage import materialize

# 2^12 HyperLogLog registers give a standard error of 1.6%. Estimates are nearly exact at low cardinality.
_REGISTER_BITS = 12


def product_revenue_ranking(purchases: DataFrame) -> DataFrame:
    """Return each product's revenue, rank and cumulative share of total revenue.

    The ranking is global, so it is computed in quantile bands rather than in a single sort.
    """
    revenues = materialize(
        purchases.dropna(subset=["product_id", "purchase"])
        .groupBy("product_id")
        .agg(F.sum("purchase").alias("revenue"))
    )
    counts = (
        with_quantile_band(revenues, "revenue", "band")
        .groupBy("band", "revenue")
        .agg(count("*").alias("tied"))
    )
    revenue_desc = SlicedOrder(
        keys=[], slice_column="band", columns=["revenue"], descending=True
    )
    measures = {"products": col("tied"), "money": col("tied") * col("revenue")}
    ranks = with_running_totals(counts, revenue_desc, measures).select(
        "revenue",
        (col("products_so_far") - col("tied") + 1).alias("revenue_rank"),
        percentage(col("money_so_far"), col("money_overall")).alias(
            "running_share_pct"
        ),
    )
    return Lookup(ranks, ["revenue"]).attach(revenues)


def approx_buyers_per_product(purchases: DataFrame) -> DataFrame:
    """Return each product's exact purchase count and approximate distinct buyers, using one shuffle of HLL sketches."""
    buyers = hll_sketch_estimate(hll_sketch_agg("user_id", _REGISTER_BITS))
    return purchases.groupBy("product_id").agg(
        count("*").alias("sales"), buyers.alias("buyers")
    )

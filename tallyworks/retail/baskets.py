"""Market basket analysis, where a basket is a customer's entire purchase history."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from tallyworks import settings
from tallyworks.operators.cooccurrence import get_top_cooccurrences
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordered import with_row_number
from tallyworks.plans.lineage import materialize, materialize_if_needed


def encode_baskets(purchases: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return the distinct (``basket``, ``item``) pairs and a lookup from ``item`` to ``product_id``.

    Items are integer codes that preserve the order of product ids and are much cheaper to shuffle and compare.
    """
    user_products = purchases.select("user_id", "product_id").dropna()
    product_codes = with_row_number(
        user_products.select("product_id").distinct(), ["product_id"], "item"
    )
    product_lookup = Lookup(product_codes, ["product_id"], stored=True)
    basket_items = (
        product_lookup.attach(user_products)
        .select(col("user_id").alias("basket"), "item")
        .distinct()
    )
    return materialize(basket_items), product_lookup.by(["item"])


def products_bought_together(purchases: DataFrame, limit: int = 5) -> DataFrame:
    """For each product, return the ``limit`` others with the most shared buyers. Ties go to the smaller id."""
    basket_items, product_lookup = encode_baskets(purchases)
    product_pairs = product_lookup.attach_each(
        materialize_if_needed(get_top_cooccurrences(basket_items, limit)),
        {"": ["item"], "other_": ["partner"]},
    )
    return product_pairs.select(
        "product_id", "place", "other_product_id", col("shared").alias("shared_buyers")
    )


def frequent_category_sets(
    purchases: DataFrame, min_support: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return the category itemsets that appear in at least a ``min_support`` fraction of customer baskets."""
    baskets = materialize(
        purchases.dropna(subset=["user_id", "product_category"])
        .groupBy("user_id")
        .agg(collect_set("product_category").alias("items"))
        .select("items")
    )
    num_customers = max(baskets.count(), 1)
    # Subtract 0.5 from the exact minimum count so that floating-point error cannot shift the threshold.
    adjusted_support = (math.ceil(min_support * num_customers) - 0.5) / num_customers
    fp_growth = FPGrowth(
        minSupport=adjusted_support,
        numPartitions=settings.get_shuffle_partitions(purchases.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("customers"),
    )

"""Product recommendations using item-based collaborative filtering.

Each product that a customer bought votes for its nearest neighbours, weighted by the share of its
buyers who also bought them. Short lists are backfilled with popular items. No step scores every
customer against every product: the cost scales with the number of purchases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, pmod, try_divide

from tallyworks import settings
from tallyworks.operators.cooccurrence import get_top_cooccurrences
from tallyworks.operators.copies import repeat_rows
from tallyworks.operators.evaluation import EvaluationResult
from tallyworks.operators.joins import HotKeys, Lookup
from tallyworks.operators.leaders import get_top_n_per_group
from tallyworks.operators.ordered import (
    SlicedOrder,
    with_row_number,
    with_running_totals,
)
from tallyworks.operators.voting import get_top_voted_items
from tallyworks.plans.lineage import materialize
from tallyworks.plans.sizing import compute_num_partitions
from tallyworks.plans.unions import union_all
from tallyworks.retail.baskets import encode_baskets

MIN_PRODUCTS_FOR_HOLDOUT = 5

# Votes are scaled to fixed-point integers so that their sums do not depend on row order.
_VOTE_SCALE = 1_000_000


def with_holdout_flag(basket_items: DataFrame) -> DataFrame:
    """Flag one item in each large enough basket as ``hidden``: the one at index basket ID modulo basket size."""
    spark = basket_items.sparkSession

    def count_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("basket")
        return df.repartition(
            compute_num_partitions(spark, basket_items.count()), "basket"
        ).withColumns(
            {
                "items_so_far": count("*").over(window.orderBy("item")),
                "items_overall": count("*").over(window),
            }
        )

    def count_in_slices(df: DataFrame) -> DataFrame:
        slice_id = floor(col("item") / settings.get_task_rows(spark))
        by_item = SlicedOrder(keys=["basket"], slice_column="stretch", columns=["item"])
        return with_running_totals(
            df.withColumn("stretch", slice_id), by_item, {"items": lit(1)}
        ).drop("stretch")

    counted = HotKeys(basket_items, ["basket"]).treat_apart(
        basket_items, count_with_window, count_in_slices
    )
    size = col("items_overall")
    is_holdout = (size >= MIN_PRODUCTS_FOR_HOLDOUT) & (
        col("items_so_far") - 1 == pmod("basket", size)
    )
    return counted.select("basket", "item", is_holdout.alias("hidden"))


def rank_items_by_popularity(basket_items: DataFrame) -> Lookup:
    """Rank items by descending ``buyers`` count in ``chart_place``, breaking ties by smallest ``item``."""
    buyer_counts = basket_items.groupBy("item").agg(count("*").alias("buyers"))
    return Lookup(
        with_row_number(buyer_counts, [desc("buyers"), "item"], "chart_place"),
        ["item"],
        stored=True,
    )


def recommend(
    basket_items: DataFrame, popularity: Lookup, limit: int, num_neighbours: int = 10
) -> DataFrame:
    """Return each basket's top ``limit`` new items, ranked by ``place``. Expects distinct (basket, item) pairs."""
    neighbours = materialize(
        get_top_cooccurrences(basket_items, num_neighbours).drop("place")
    )
    vote_weight = floor(col("shared") / (col("buyers") + 1) * _VOTE_SCALE)
    votes = materialize(
        popularity.attach(neighbours).select(
            "item", "partner", vote_weight.alias("votes")
        )
    )
    top_items = materialize(get_top_voted_items(basket_items, votes, limit))
    return top_items.unionByName(
        _fill_with_popular_items(basket_items, top_items, popularity, limit)
    )


def _fill_with_popular_items(
    basket_items: DataFrame, top_items: DataFrame, popularity: Lookup, limit: int
) -> DataFrame:
    """Return backfill rows of popular items for baskets with fewer than ``limit`` recommendations."""
    full = top_items.filter(col("place") == limit)
    unfilled = Lookup(
        basket_items.select("basket")
        .distinct()
        .join(full.hint("merge"), "basket", "left_anti"),
        ["basket"],
    )
    excluded = materialize(unfilled.known(union_all([basket_items, top_items])))
    # Fetch enough candidates to fill the list even after dropping items already bought or recommended.
    counts = excluded.groupBy("basket").agg(
        count("place").alias("listed"), count("*").alias("taken")
    )
    max_rank = col("taken") + limit - col("listed")
    candidates = (
        popularity.by(["chart_place"])
        .attach(repeat_rows(counts, max_rank, "chart_place"))
        .dropna(subset="item")
    )
    ranked = get_top_n_per_group(
        candidates.join(excluded, ["basket", "item"], "left_anti"),
        ["basket"],
        ["chart_place"],
        limit,
    )
    backfill = ranked.select(
        "basket", (col("listed") + col("place")).cast("int").alias("place"), "item"
    )
    return backfill.filter(col("place") <= limit)


def product_recommendations(purchases: DataFrame, limit: int = 10) -> EvaluationResult:
    """Recommend products to every customer, holding out one product from each customer with five or more.

    The report compares the model's holdout hit rate with that of a popularity baseline, which
    recommends the most popular products that each customer has not bought.
    """
    basket_items, catalogue = encode_baskets(purchases)
    flagged = materialize(with_holdout_flag(basket_items))
    holdout = flagged.filter("hidden")
    training = flagged.filter(~col("hidden")).drop("hidden")
    popularity = rank_items_by_popularity(training)
    recommended = materialize(recommend(training, popularity, limit))

    def compute_hit_rate(hits: DataFrame) -> Column:
        return try_divide(hits.agg(count("*")).scalar(), col("hidden_pairs"))

    report = holdout.agg(count("*").alias("hidden_pairs")).select(
        "hidden_pairs",
        compute_hit_rate(recommended.join(holdout, ["basket", "item"])).alias(
            "model_share"
        ),
        compute_hit_rate(
            _find_popularity_baseline_hits(holdout, training, popularity, limit)
        ).alias("baseline_share"),
    )
    decoded = catalogue.attach(recommended).select(
        col("basket").alias("user_id"), "place", "product_id"
    )
    return EvaluationResult(decoded, report)


def _find_popularity_baseline_hits(
    holdout: DataFrame, training: DataFrame, popularity: Lookup, limit: int
) -> DataFrame:
    """Return the baskets whose holdout item is in the top ``limit`` by popularity, excluding their training items."""
    # A basket excludes only its own items, so ranks beyond the largest basket size plus the limit cannot be hits.
    max_size = training.groupBy("basket").count().agg(F.max("count")).first()[0] or 0
    candidates = Lookup(
        popularity.table.filter(col("chart_place") <= max_size + limit),
        ["item"],
        stored=True,
    )
    holdout_ranks, training_ranks = (
        candidates.attach(df).dropna(subset="chart_place") for df in (holdout, training)
    )
    holdout_lookup = Lookup(
        holdout_ranks.select("basket", col("chart_place").alias("sought")), ["basket"]
    )
    higher_ranked = holdout_lookup.attach(training_ranks).filter(
        col("chart_place") < col("sought")
    )
    return (
        union_all([holdout_lookup.table, higher_ranked])
        .groupBy("basket", "sought")
        .agg(count("chart_place").alias("struck_out"))
        .filter(col("sought") - col("struck_out") <= limit)
    )

"""Customer segmentation using k-means on each customer's share of purchases per product category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    map_from_entries,
    sort_array,
    struct,
    transform,
    transform_values,
)

from tallyworks.operators.clustering import k_means
from tallyworks.operators.evaluation import EvaluationResult
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordered import with_row_number
from tallyworks.plans.lineage import materialize


def build_category_features(purchases: DataFrame) -> tuple[DataFrame, int]:
    """Return each customer's ``sales`` and sparse vector of category shares (``point``), and the category count."""
    valid = purchases.select("user_id", "product_category").dropna()
    category_index = with_row_number(
        valid.select("product_category").distinct(), ["product_category"], "axis"
    )
    counts = Lookup(category_index, ["product_category"], stored=True).attach(
        valid.groupBy(*valid.columns).count()
    )
    feature = struct(
        (col("axis") - 1).cast("int").alias("axis"),
        "product_category",
        col("count").alias("value"),
    )
    customers = counts.groupBy("user_id").agg(
        F.sum("count").alias("sales"),
        sort_array(collect_list(feature)).alias("tallies"),
    )
    shares = transform(
        "tallies", lambda entry: entry.withField("value", entry["value"] / col("sales"))
    )
    return (
        customers.select("user_id", "sales", shares.alias("point")),
        category_index.count(),
    )


def customer_segments(
    purchases: DataFrame, segments: int = 6, seed: int = 0
) -> EvaluationResult:
    """Assign each customer to a ``segment``. The report lists each segment's size and non-zero centroid values."""
    features, num_categories = build_category_features(purchases)
    features = materialize(features)
    points = features.groupBy("point").agg(count("*").alias("weight"))
    assignments = materialize(
        k_means(points, num_categories, segments, seed).withColumnRenamed(
            "cluster", "segment"
        )
    )
    customers = Lookup(assignments.drop("weight"), ["point"], stored=True).attach(
        features
    )
    return EvaluationResult(
        customers.select("user_id", "sales", "segment"),
        _summarize_segments(assignments),
    )


def _summarize_segments(assignments: DataFrame) -> DataFrame:
    totals = (
        assignments.select("segment", "weight", inline("point"))
        .groupBy("segment", "product_category")
        .agg(F.sum(col("weight") * col("value")).alias("total"))
        .groupBy("segment")
        .agg(
            map_from_entries(
                sort_array(collect_list(struct("product_category", "total")))
            ).alias("totals")
        )
    )
    sizes = assignments.groupBy("segment").agg(F.sum("weight").alias("customers"))
    centroid = transform_values("totals", lambda _, total: total / col("customers"))
    return (
        sizes.join(totals, "segment")
        .select("segment", "customers", centroid.alias("centre"))
        .orderBy("segment")
    )

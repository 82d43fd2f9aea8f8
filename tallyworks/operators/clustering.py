"""k-means clustering of sparse points, initialized and fitted on the full dataset with Spark ML."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructField, StructType

from tallyworks import settings
from tallyworks.plans.lineage import cached, materialize

# A single initialization often merges two distinct clusters and splits another, so keep the best of several.
_NUM_INITIALIZATIONS = 3
_INIT_STEPS = 5
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3
# Costs are summed in task completion order, so equal costs may differ by up to this relative tolerance.
_COST_TOLERANCE = 1e-9


def k_means(
    points: DataFrame, num_features: int, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add a ``cluster`` column to a DataFrame of distinct points, each with a ``weight``.

    A ``point`` is an array of its non-zero coordinates as (``axis``, ``value``) structs, sorted by ascending axis.
    The result has fewer than ``num_clusters`` clusters only if there are fewer points than that.
    """
    vectors = _with_vectors(points, num_features)
    if vectors.isEmpty():
        return points.withColumn("cluster", lit(0))
    # Partition and sort by point so that random initialization does not depend on the input partitioning.
    partitioned_df = vectors.repartition(
        settings.get_shuffle_partitions(points.sparkSession), "point"
    )
    estimator = KMeans(
        k=num_clusters,
        initSteps=_INIT_STEPS,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        weightCol="weight",
        predictionCol="cluster",
    )
    with cached(
        partitioned_df.sortWithinPartitions("point").select("features", "weight")
    ) as train_df:
        best_model = _select_best_model(
            [
                estimator.setSeed(seed * _NUM_INITIALIZATIONS + trial).fit(train_df)
                for trial in range(_NUM_INITIALIZATIONS)
            ]
        )
    return best_model.transform(vectors).drop("features")


def _select_best_model(models: list[KMeansModel]) -> KMeansModel:
    num_empty_clusters, cost = min(map(_get_model_sort_key, models))
    return next(
        model
        for model in models
        if _get_model_sort_key(model)
        <= (num_empty_clusters, cost * (1 + _COST_TOLERANCE))
    )


def _get_model_sort_key(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), model.summary.trainingCost


def _with_vectors(points: DataFrame, num_features: int) -> DataFrame:
    """Write the points as sparse vector structs and read them back as ``VectorUDT``, avoiding a Python UDF."""
    features = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(num_features).alias("size"),
        col("point.axis").alias("indices"),
        col("point.value").alias("values"),
    )
    schema = StructType([*points.schema, StructField("features", VectorUDT())])
    return materialize(points.withColumn("features", features), read_as=schema)

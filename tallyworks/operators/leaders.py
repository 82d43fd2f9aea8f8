"""Top-N and min/max row selection, per group or across a table, with explicit tie handling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_func: Callable[[], Column] = row_number,
    rank_column: str = "place",
) -> DataFrame:
    """Return the rows ranked in the top ``n`` of each group, with their rank in ``rank_column``.

    ``rank_func`` is ``row_number``, ``rank`` or ``dense_rank``. Filtering directly on the rank lets Spark
    apply the group limit in each task before the shuffle, so a skewed group is not sent whole to one task.
    """
    rank = rank_func().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return exactly one row per group: the first when sorted by ``order_by``."""
    return get_top_n_per_group(df, keys, order_by, 1, row_number, "_place").drop(
        "_place"
    )


def get_max_rows_per_group(
    df: DataFrame, keys: Sequence[str], metric: str
) -> DataFrame:
    """Return all rows with the maximum ``metric`` in their group, including groups with null keys."""
    return get_top_n_per_group(df, keys, [desc(metric)], 1, F.rank, "_place").drop(
        "_place"
    )


def get_max_rows_by_join(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Like ``get_max_rows_per_group``, but semi join on each group's maximum, which excludes null keys."""
    max_df = df.groupBy(*keys).agg(F.max(metric).alias(metric))
    return df.join(max_df, [*keys, metric], "left_semi").select(df.columns)


def get_extreme_rows_with_ties(
    df: DataFrame, metric: str, max_label: str, min_label: str
) -> DataFrame:
    """Return all rows with the global maximum or minimum ``metric``, labelled in a leading ``extreme`` column.

    A row that is both the maximum and the minimum appears once per label.
    """
    bounds = df.agg(
        struct(F.max(metric).alias("high"), F.min(metric).alias("low"))
    ).scalar()
    labels = array(
        when(col(metric) == bounds["high"], max_label),
        when(col(metric) == bounds["low"], min_label),
    )
    labelled_df = df.withColumn("_labels", labels).select(
        explode("_labels").alias("extreme"), *df.columns
    )
    return labelled_df.filter(col("extreme").isNotNull())


def get_extreme_rows(
    df: DataFrame, metric: str, tie_breaker: str, max_label: str, min_label: str
) -> DataFrame:
    """Return one row each for the maximum and minimum non-null ``metric``, labelled in ``extreme``.

    In both cases, ties are broken by ascending ``tie_breaker``, nulls first.
    """
    non_null_df = df.filter(col(metric).isNotNull())

    def get_first_row(order_by: Column, label: str) -> DataFrame:
        return (
            non_null_df.orderBy(order_by, tie_breaker)
            .limit(1)
            .select(lit(label).alias("extreme"), "*")
        )

    return get_first_row(desc(metric), max_label).unionByName(
        get_first_row(asc(metric), min_label)
    )

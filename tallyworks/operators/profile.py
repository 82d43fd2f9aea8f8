"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    struct,
    when,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and mode (as a string) with its frequency.

    All columns share one scan and one shuffle of value counts. Ties for the mode go to the
    lexicographically smallest value.
    """
    values = array(*(col(name).cast("string") for name in df.columns))
    value_counts = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Add a zero-count placeholder per column so that every column is reported even for an empty table.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("position"),
        lit(None).alias("value"),
        lit(0).alias("count"),
    )
    is_null = col("value").isNull()
    mode = F.min(when(~is_null, struct((-col("count")).alias("rarity"), "value")))
    column_stats = (
        value_counts.unionByName(placeholders)
        .groupBy("position")
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            mode.alias("top"),
        )
    )
    return column_stats.select(
        get(lit(df.columns), col("position")).alias("column_name"),
        "null_count",
        "distinct_count",
        col("top.value").alias("top_value"),
        coalesce(-col("top.rarity"), lit(0)).alias("top_count"),
    )

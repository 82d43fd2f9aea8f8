"""Operators for exact duplicate rows, which cannot be spread across partitions by any key or content hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tallyworks import settings


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``index_col``.

    Each row's copies are first split into task-sized ranges, which are shuffled before being exploded.
    """
    spark = df.sparkSession
    chunk_size = settings.get_task_rows(spark)
    chunks = (
        df.withColumn("_times", num_copies.cast("bigint"))
        .filter(col("_times") > 0)
        .withColumn("_from", explode(sequence(lit(1), col("_times"), lit(chunk_size))))
        .repartition(settings.get_shuffle_partitions(spark), *df.columns, "_from")
    )
    copy_indices = sequence(
        col("_from"), least(col("_from") + (chunk_size - 1), col("_times"))
    )
    return chunks.select(*df.columns, explode(copy_indices).alias(index_col))


def split_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into its distinct rows and the remaining duplicates.

    Duplicates are counted map-side before the shuffle, so a heavily duplicated row costs no more
    than any other.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    duplicates = repeat_rows(counts, col("_copies") - 1, "_copy")
    # Both outputs reference the count so that Spark reuses the aggregation's shuffle.
    return counts.filter(col("_copies") > 0).select(df.columns), duplicates.select(
        df.columns
    )

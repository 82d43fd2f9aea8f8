"""Stateful transformations shared by the streaming queries.

Unlike ``dropDuplicates`` alone, these partially aggregate each key within each task first, so the
duplicates of a hot key are not all shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp


def deduplicate_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key exactly once, in the micro-batch where it first appears. Keeps one state row per key."""
    # In a stream, current_timestamp() is the micro-batch timestamp, which is restored from the checkpoint on replay.
    timestamped = stream.select(*keys, current_timestamp().alias("_batch_time"))
    flagged = timestamped.groupBy(*keys).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def emit_on_count_threshold(
    stream: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Emit each key exactly once, in the micro-batch where its row count reaches ``threshold``."""
    key_counts = stream.groupBy(*keys).agg(count("*").alias("_rows"))
    return key_counts.filter(col("_rows") >= threshold).drop("_rows").dropDuplicates()

"""Size estimates that drive broadcasting, sampling, materialization and partition counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import BooleanType, DateType, NumericType

from tallyworks import settings

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType)
_FIELD_BYTES = 8
_HASH_ENTRY_BYTES = 48
# Task capacity, as a multiple of the row limit for an unsalted key.
_LARGEST_KEYS_PER_TASK = 10


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from the planner's file statistics, without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too small to justify an extra job."""
    return estimate_input_bytes(df) <= settings.get_small_input_bytes(df.sparkSession)


def estimate_sample_fraction(df: DataFrame, target_rows: int) -> float:
    """Return the sampling fraction that yields about ``target_rows`` rows, or 1.0 for a small input."""
    return 1.0 if is_small_input(df) else target_rows / max(df.count(), target_rows)


def compute_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Return the shuffle partition count, raised if needed so each task's share of narrow rows fits in memory."""
    return max(
        settings.get_shuffle_partitions(spark),
        math.ceil(num_rows / settings.get_task_rows(spark) / _LARGEST_KEYS_PER_TASK),
    )


def measure_hash_table_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its in-memory size as a join hash table.

    File sizes are not a reliable proxy, since repetitive columns can compress a hundredfold.
    """
    row_bytes = lit(_HASH_ENTRY_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += coalesce(octet_length(df[field.name].cast("string")), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a job that scans ``df``."""
    return measure_hash_table_bytes(df) <= settings.broadcast_bytes(df.sparkSession)

"""Rank, running total and lag operators for groups too large to sort in one task.

A window function shuffles each group to a single task. These operators partition by slice instead: a
contiguous range of the sort order, identified by a monotonic column such as a date or a quantile bucket.
Each slice is sorted independently, and only one row per slice is needed to combine results across slices.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyworks import settings
from tallyworks.operators.joins import Lookup
from tallyworks.plans.lineage import materialize
from tallyworks.plans.sizing import estimate_sample_fraction

_BANDS_PER_PARTITION = 4
_MAX_BANDS = 10_000
_SAMPLED_ROWS_PER_BAND = 100


@dataclass(frozen=True)
class SlicedOrder:
    """A sort order on ``columns`` within each group of ``keys``, partitioned into slices by ``slice_column``."""

    keys: Sequence[str]
    slice_column: str
    columns: Sequence[str]
    descending: bool = False

    @property
    def across_slices(self) -> Column:
        """The sort order of a group's slices."""
        return self._direction(self.slice_column)

    @property
    def within_slice(self) -> list[Column]:
        """The sort order of a slice's rows."""
        return [self._direction(column) for column in self.columns]

    def _direction(self, column: str) -> Column:
        return desc(column) if self.descending else asc(column)


def with_quantile_band(
    df: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    """Add a quantile bucket index that increases with a numeric column and splits the rows roughly evenly.

    Triggers a Spark job to estimate the quantiles. Equal values always fall in the same bucket.
    """
    num_bands = min(
        _BANDS_PER_PARTITION * settings.get_shuffle_partitions(df.sparkSession),
        _MAX_BANDS,
    )
    # Sample first to bound the size of the quantile sketches, which a single task has to merge.
    sample_df = df.sample(
        estimate_sample_fraction(df, _SAMPLED_ROWS_PER_BAND * num_bands), seed=0
    )
    quantiles = sample_df.approxQuantile(
        input_column,
        [band / num_bands for band in range(1, num_bands)],
        0.25 / num_bands,
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_banded", outputCol=output_column, handleInvalid="keep"
    )
    # Adding zero normalizes -0.0 to 0.0. They are equal in SQL, but not in Bucketizer's binary search.
    return bucketizer.transform(df.withColumn("_banded", col(input_column) + 0.0)).drop(
        "_banded"
    )


def with_lag(
    df: DataFrame, order: SlicedOrder, lag_columns: Mapping[str, str]
) -> DataFrame:
    """Add values from the previous row, or null for the first row of a group.

    ``lag_columns`` maps output column names to source column names.
    """
    lag_values = struct(
        *(col(source).alias(output) for output, source in lag_columns.items())
    )
    slice_window = Window.partitionBy(*order.keys, order.slice_column).orderBy(
        *order.within_slice
    )
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = df.withColumns(
        {
            "_before": lag(lag_values).over(slice_window),
            "_slice_end": last(lag_values).over(full_slice_window),
        }
    )
    # Only the first row of each slice still needs a lag value, so only those rows share one partition per group.
    is_slice_start = col("_before").isNull()
    boundary_window = Window.partitionBy(
        *order.keys, when(~is_slice_start, struct(order.slice_column))
    )
    previous_values = coalesce(
        "_before", lag("_slice_end").over(boundary_window.orderBy(order.across_slices))
    )
    return lagged_df.withColumn("_before", previous_values).select(
        *df.columns, "_before.*"
    )


def with_running_totals(
    df: DataFrame, order: SlicedOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total and a group total for each named amount. Amounts must be non-null.

    ``<name>_so_far`` sums from the start of the group through the current row and its ties, and
    ``<name>_overall`` sums the whole group.
    """
    # The struct makes the join null-safe, and sorting by its hash first avoids most struct comparisons.
    slice_id = struct(*order.keys, order.slice_column)
    slice_key = xxhash64(slice_id).alias("_hash"), slice_id.alias("_slice")
    slice_totals = df.groupBy(*order.keys, order.slice_column).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    # This window runs over one row per slice, so it stays small even without partition keys.
    group_window = Window.partitionBy(*order.keys)
    slice_window = Window.partitionBy("_hash", "_slice").orderBy(*order.within_slice)
    slice_exprs, row_exprs = [], []
    for name, amount in amounts.items():
        slice_offset = F.sum(name).over(
            group_window.orderBy(order.across_slices)
        ) - col(name)
        slice_exprs += [
            slice_offset.alias(f"{name}_before"),
            F.sum(name).over(group_window).alias(f"{name}_overall"),
        ]
        running_total = col(f"{name}_before") + F.sum(amount).over(slice_window)
        row_exprs += [running_total.alias(f"{name}_so_far"), f"{name}_overall"]
    joined_df = df.select("*", *slice_key).join(
        slice_totals.select(*slice_key, *slice_exprs), ["_hash", "_slice"]
    )
    return joined_df.select(*df.columns, *row_exprs)


def with_rank(df: DataFrame, order: SlicedOrder, output_column: str) -> DataFrame:
    """Add each row's rank within its group. As with SQL ``RANK``, ties share a rank and leave a gap.

    Ties are aggregated before sorting, so heavily repeated values do not skew the sort.
    """
    rank_keys = [*order.keys, *order.columns]
    tie_counts = df.groupBy(*dict.fromkeys([*rank_keys, order.slice_column])).agg(
        count("*").alias("_tied")
    )
    running_counts = with_running_totals(tie_counts, order, {"_rows": col("_tied")})
    ranks = running_counts.select(
        *rank_keys, (col("_rows_so_far") - col("_tied") + 1).alias(output_column)
    )
    return Lookup(ranks, rank_keys).attach(df)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global, 1-based row number by ``order_by``, using a distributed sort and per-partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )
    offsets, running_count = {}, 0
    for partition_id, row_count, max_id in sorted(partition_stats):
        running_count += row_count
        offsets[partition_id] = running_count - max_id
    offset_list = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset_array = from_json(lit(json.dumps(offset_list)), "array<bigint>")
    return sorted_df.select(
        *df.columns,
        (col("_serial") + get(offset_array, col("_range"))).alias(output_column),
    )

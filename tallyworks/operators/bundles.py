"""Pack rows that share a key into one row. No shuffle is needed, so this can run before a streaming join."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, explode, inline, lit, sequence
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

_DUPLICATE_COUNT_COLUMN = "_copies"


def pack_rows(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Collect ``value_cols`` into arrays within each Arrow batch, grouping by all other columns.

    Duplicate rows are stored once with a count. Each key produces one row per batch, however frequent it is.
    """
    columns = df.columns
    key_cols = [name for name in df.columns if name not in value_cols]
    element_types = {
        **{name: df.schema[name].dataType for name in value_cols},
        _DUPLICATE_COUNT_COLUMN: LongType(),
    }
    array_fields = [
        StructField(name, ArrayType(data_type))
        for name, data_type in element_types.items()
    ]

    # The closure is serialized with the task, so executors do not need this package installed.
    def pack_batches(batches):
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            counts = counts.select([*columns, "count_all"]).rename_columns(
                [*columns, _DUPLICATE_COUNT_COLUMN]
            )
            packed = counts.group_by(key_cols, use_threads=False).aggregate(
                [(name, "list") for name in element_types]
            )
            packed = packed.select(
                [*key_cols, *(f"{name}_list" for name in element_types)]
            )
            yield from packed.rename_columns([*key_cols, *element_types]).to_batches()

    return df.mapInArrow(
        pack_batches, StructType([*(df.schema[key] for key in key_cols), *array_fields])
    )


def unpack_rows(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Reverse ``pack_rows``, keeping any columns added since packing."""
    other_cols = [
        name
        for name in df.columns
        if name not in (*value_cols, _DUPLICATE_COUNT_COLUMN)
    ]
    exploded_df = df.select(
        *other_cols, inline(arrays_zip(*value_cols, _DUPLICATE_COUNT_COLUMN))
    )
    return (
        exploded_df.withColumn(
            _DUPLICATE_COUNT_COLUMN, explode(sequence(lit(1), _DUPLICATE_COUNT_COLUMN))
        )
        .select(df.columns)
        .drop(_DUPLICATE_COUNT_COLUMN)
    )

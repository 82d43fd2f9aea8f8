"""Helpers for applying Python functions to Arrow batches, sliced to bound worker memory usage."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 3 * 1024 * 1024

# Nested rows use tens of times more memory as Python objects than in Arrow.
_ROW_SLICE_BYTES = 256 * 1024


def slices(rows: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Yield slices of an array or batch in order, halving until each fits in ``max_bytes`` or is a single row."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from slices(rows.slice(0, len(rows) // 2), max_bytes)
        yield from slices(rows.slice(len(rows) // 2), max_bytes)
    elif len(rows):
        yield rows


def map_arrays(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a column as a vectorized UDF, one Arrow array at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch))

    # Mark the UDF as nondeterministic so the optimizer doesn't duplicate it in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def map_values(func: Callable, column: Column, return_type: str) -> Column:
    """Apply ``func`` to each value of a column. ``func`` returns structs as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_arrays(
        lambda values: pa.array(map(func, values.to_pylist()), arrow_type),
        column,
        return_type,
    )


def map_slices(
    func: Callable[[pa.RecordBatch], Iterable[dict]], df: DataFrame, schema: str
) -> DataFrame:
    """Flat-map ``func`` over record batch slices of ``df``. Each call yields zero or more dicts of columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield from (
                    pa.RecordBatch.from_pydict(columns, arrow_schema)
                    for columns in func(batch_slice)
                )

    return df.mapInArrow(apply, schema)


def map_rows(
    func: Callable[[dict], Iterable[tuple]], df: DataFrame, schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``. Each call yields zero or more tuples."""
    column_names = DataType.fromDDL(schema).names

    def apply(batch: pa.RecordBatch) -> Iterator[dict]:
        for batch_slice in slices(batch, _ROW_SLICE_BYTES):
            if results := [
                result for row in batch_slice.to_pylist() for result in func(row)
            ]:
                yield dict(zip(column_names, zip(*results)))

    return map_slices(apply, df, schema)


class _PicklableFunction:
    """Wrapper that unpickles as the wrapped function. Broadcasts use plain pickle, which cannot serialize code."""

    def __init__(self, func: Callable):
        self._function = func

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._function),)


def broadcast_function(spark: SparkSession, func: Callable) -> Callable:
    """Broadcast a function and its captured data, so each worker loads it once and reuses it across tasks."""
    broadcast_var = spark.sparkContext.broadcast(_PicklableFunction(func))
    return lambda *args: broadcast_var.value(*args)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and its value offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of ``flatten_binary_array``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )

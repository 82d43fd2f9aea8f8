"""Lists of whole numbers in as few bytes as they need, for shuffles that carry many lists to Python."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lpad, transform, unhex


def compute_packed_width(df: DataFrame, column: str) -> int:
    """The bytes that hold any number of a column. This runs a job over ``df``."""
    lowest, highest = df.agg(F.min(column), F.max(column)).fillna(0).first()
    return 8 if lowest < 0 else math.ceil(max(highest, 1).bit_length() / 8)


def pack_numbers(numbers: Column, width: int) -> Column:
    """An array of non-null numbers as one binary value, with ``width`` bytes for each."""
    return unhex(
        array_join(
            transform(numbers, lambda number: lpad(F.hex(number), 2 * width, "0")), ""
        )
    )


def make_unpacker(width: int) -> Callable:
    """A function from an Arrow array of packed lists to all their numbers, and how many each list has."""

    # A closure is shipped with the task, so executors need not have this package installed.
    def unpack(lists):
        lists = lists.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = lists.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(lists) + 1, 8 * lists.offset)
        digits = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        numbers = np.zeros(len(digits) // width, np.int64)
        for place in range(width):
            numbers <<= 8
            numbers |= digits[place::width]
        return numbers, np.diff(bounds) // width

    return unpack

"""Efficient union of many DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null.

    Spark analyses the whole plan at every union, so the inputs are combined as a balanced tree, not a chain.
    """
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )

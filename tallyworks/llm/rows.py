"""Helpers for adding lookup columns to documents without column name collisions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tallyworks.operators.joins import Lookup


def wrap_rows_in_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all columns of ``docs`` in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return docs.select(struct("*").alias("row"), *columns)


def with_lookup_columns(
    docs: DataFrame,
    input_columns: Sequence[Column | str],
    lookup: Lookup,
    output_columns: Mapping[str, Column],
) -> DataFrame:
    """Add ``output_columns`` like ``docs.withColumns``, computing them from ``input_columns`` and ``lookup``.

    ``input_columns`` are evaluated against ``docs`` and must include the lookup's join keys.
    """
    row = col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return (
        lookup.attach(wrap_rows_in_struct(docs, *input_columns))
        .select(row.alias("row"))
        .select("row.*")
    )

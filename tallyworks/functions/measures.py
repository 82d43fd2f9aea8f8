"""Numeric and date column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    current_date,
    datediff,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)


def coalesce_to_zero(column: Column) -> Column:
    """Cast an integer column to bigint, replacing null with 0."""
    return coalesce(column.cast("bigint"), lit(0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return try_divide(part, total) * 100


def row_count(weight_col: str | None = None, condition: Column | bool = True) -> Column:
    """Count the rows in a group that match ``condition``, or sum their weights if ``weight_col`` is given."""
    return (
        F.sum(when(lit(condition), col(weight_col)).otherwise(0))
        if weight_col
        else count_if(lit(condition))
    )


def mean(value_col: str, weight_col: str | None = None) -> Column:
    """Return the optionally weighted mean of a group's non-null values, or null if there are none."""
    if not weight_col:
        return avg(value_col)
    return try_divide(
        F.sum(col(value_col).cast("double") * col(weight_col)),
        row_count(weight_col, isnotnull(value_col)),
    )


def age_in_years(year: Column, as_of_year: int | None = None) -> Column:
    """Return the number of years from ``year`` to ``as_of_year``, which defaults to the current year."""
    as_of = F.year(current_date()) if as_of_year is None else lit(as_of_year)
    return as_of - year.cast("bigint")


def longest_gap(sorted_dates: Column) -> Column:
    """Return the longest gap in an ascending array of dates, as a struct of ``days`` and ``end_date``.

    Ties resolve to the latest gap. Returns null for fewer than two dates.
    """
    gaps = zip_with(
        sorted_dates,
        F.slice(sorted_dates, 2, size(sorted_dates)),
        lambda start, end: when(
            end.isNotNull(),
            struct(datediff(end, start).alias("days"), end.alias("end_date")),
        ),
    )
    return array_max(gaps)

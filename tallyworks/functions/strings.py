"""Column expressions for splitting and matching strings."""

from pyspark.sql import Column
from pyspark.sql.functions import array, get, lower, rtrim, split, when


def words(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Other empty tokens are kept. An empty line yields one empty token, and a line of only spaces yields none.
    """
    trimmed = rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return when(only_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def get_comma_separated_field(line: Column, index: int) -> Column:
    """Return the field at zero-based ``index``, or null if absent. Splits on every comma, even inside quotes."""
    return get(split(line, ",", index + 2), index)


def contains_except(text: Column, include: str, exclude: str | None) -> Column:
    """Check whether ``text`` contains ``include`` but not ``exclude``, using case-insensitive literal matching."""
    lowercased = lower(text)
    has_match = lowercased.contains(include.lower())
    return has_match & ~lowercased.contains(exclude.lower()) if exclude else has_match

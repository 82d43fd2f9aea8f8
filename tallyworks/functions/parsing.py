"""Parsers for raw string columns. Malformed values become null instead of failing the job, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when
from pyspark.sql.types import DataType, IntegerType, LongType

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Maximum number of digits guaranteed not to overflow each type.
_MAX_DIGITS = {IntegerType(): 9, LongType(): 18}

# Lowercase flag values that are treated as false.
_FALSE_VALUES = ("false", "0")


def iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format.

    A plain cast is too lenient: it also accepts ``1994``, ``1994-6-1`` and a trailing time.
    """
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_unsigned_integer(text: Column, data_type: DataType) -> Column:
    """Parse an int or bigint from ASCII digits, rejecting signs, whitespace and separators."""
    return when(
        text.rlike(rf"\A[0-9]{{1,{_MAX_DIGITS[data_type]}}}\z"),
        text.try_cast(data_type),
    )


def flag_is_unset(flag: Column) -> Column:
    """Check whether a boolean, numeric or string flag is null, false or 0. Unrecognized values count as set."""
    return flag.isNull() | lower(flag.cast("string")).isin(*_FALSE_VALUES)

"""Test the column expression helpers. The malformed values are synthetic."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyworks.functions.measures import (
    age_in_years,
    longest_gap,
    coalesce_to_zero,
    percentage,
)
from tallyworks.functions.parsing import flag_is_unset, iso_date, parse_unsigned_integer
from tallyworks.functions.strings import (
    get_comma_separated_field,
    contains_except,
    words,
)
from tallyworks.sources.schemas import BIGINT, INT


def evaluate(spark, func, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(func(F.col("value"))).collect()]


def test_iso_date_parses_only_strict_iso_dates(spark):
    malformed = [
        "1994-02-30",
        "1994-6-1",
        "1994",
        "17/06/1998",
        " 1994-06-01",
        "1994-06-01\n",
        "1994-06-01T",
    ]
    malformed += ["0000-01-01", "NA", "", None]
    assert evaluate(spark, iso_date, ["2024-02-29", *malformed]) == [
        date(2024, 2, 29)
    ] + [None] * len(malformed)


def test_parse_unsigned_integer_accepts_only_ascii_digits(spark):
    values = [
        "007",
        "999999999",
        "1234567890",
        "-1",
        "0.5",
        " 3",
        "3\n",
        "41,545",
        "٣",
        "",
    ]
    assert (
        evaluate(spark, lambda col: parse_unsigned_integer(col, INT), values)
        == [7, 999_999_999] + [None] * 8
    )
    assert evaluate(
        spark, lambda col: parse_unsigned_integer(col, BIGINT), ["9" * 18, "1" * 19]
    ) == [10**18 - 1, None]


def test_flag_is_unset_supports_string_boolean_and_integer_columns(spark):
    string_values = [None, "FALSE", "0", "true", "1", "no", "0.0", " FALSE"]
    assert evaluate(spark, flag_is_unset, string_values) == [True] * 3 + [False] * 5
    assert evaluate(spark, flag_is_unset, [None, False, True], "boolean") == [
        True,
        True,
        False,
    ]
    assert evaluate(spark, flag_is_unset, [None, 0, 1], "int") == [True, True, False]


def test_words_drops_only_trailing_empty_tokens(spark):
    lines = ["", "  ", "a ", " a", "a  b", "a\tb\t"]
    assert evaluate(spark, words, lines) == [
        [""],
        [],
        ["a"],
        ["", "a"],
        ["a", "", "b"],
        ["a\tb\t"],
    ]


def test_comma_separated_field_ignores_quoting_and_distinguishes_empty_from_missing(
    spark,
):
    lines = ["a,b,c,d,e", 'a,"b,c",d', "a,b,", "a,b"]
    assert evaluate(spark, lambda line: get_comma_separated_field(line, 2), lines) == [
        "c",
        'c"',
        "",
        None,
    ]


def test_contains_except_is_literal_and_case_insensitive(spark):
    names = ["The 100% CUP", "100% cup Qualification", "100 Cup", None]
    actual = evaluate(
        spark, lambda name: contains_except(name, "100% Cup", "qualification"), names
    )
    assert actual == [True, False, False, None]


def test_sums_of_large_scores_do_not_overflow(spark):
    assert evaluate(
        spark, lambda score: coalesce_to_zero(score) * 2, [2**31 - 1, None], "int"
    ) == [2**32 - 2, 0]


def test_percentage_divides_first_and_returns_null_for_zero_denominator(spark):
    assert evaluate(spark, lambda total: percentage(lit(7), total), [24, 0], "int") == [
        7 / 24 * 100,
        None,
    ]


def test_age_defaults_to_current_year(spark):
    assert evaluate(spark, age_in_years, [2000, None], "int") == [
        date.today().year - 2000,
        None,
    ]


def test_longest_gap_breaks_ties_by_latest_date(spark):
    dates = [date(2000, 1, day) for day in (1, 6, 7, 12, 13)]
    assert evaluate(spark, longest_gap, [dates, dates[:1], []], "array<date>") == [
        (5, dates[3]),
        None,
        None,
    ]

"""Search and summarize DataFrames with a ``line`` column. Matching is literal and case-sensitive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    size,
    struct,
)

from tallyworks.functions.strings import words

DEFAULT_TERM = "Java"
DEFAULT_TERMS = (DEFAULT_TERM, "the")


def filter_lines_containing(lines: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Return the lines that contain ``term`` as a substring, including within a longer word."""
    return lines.filter(col("line").contains(term))


def term_line_counts(
    lines: DataFrame, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """Count the lines that contain each term in a single scan. Terms with no matches get a count of 0."""
    count_exprs = [
        struct(
            lit(term).alias("term"),
            count_if(col("line").contains(term)).alias("line_count"),
        )
        for term in dict.fromkeys(terms)
    ]
    return lines.agg(array(*count_exprs).alias("counts")).select(inline("counts"))


def with_word_count(lines: DataFrame) -> DataFrame:
    """Add a ``words`` column with the word count of each line."""
    return lines.withColumn("words", size(words(col("line"))))


def text_summary(
    lines: DataFrame, order_column: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return one row with the line count, first line, count of lines with ``term`` and maximum words per line.

    ``order_column`` determines the first line. The match count column is named after the term, e.g. ``java_lines``.
    """
    return with_word_count(lines).agg(
        count("*").alias("line_count"),
        min_by("line", order_column).alias("first_line"),
        count_if(col("line").contains(term)).alias(f"{term.lower()}_lines"),
        F.max("words").alias("max_words"),
    )

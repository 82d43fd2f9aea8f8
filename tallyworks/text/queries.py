"""Text queries that run with default settings over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.schemas import NOTE_LINES
from tallyworks.sources.tables import read_table
from tallyworks.text import lines, vocabulary


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NOTE_LINES)


def lines_containing_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that contains the default term, with its line ID and file name."""
    return lines.filter_lines_containing(_notes(spark, data_dir))


def term_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that contain each default term."""
    return lines.term_line_counts(_notes(spark, data_dir))


def text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, first line, count of lines with the default term and maximum words per line."""
    return lines.text_summary(_notes(spark, data_dir), "line_id")


def line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and the first line, without tokenizing any lines."""
    return text_summary(spark, data_dir).select("line_count", "first_line")


def max_words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of words on a single line."""
    return text_summary(spark, data_dir).select("max_words")


def words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line ID, file name and word count of each line."""
    return lines.with_word_count(_notes(spark, data_dir)).drop("line")


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per word."""
    return vocabulary.word_occurrences(_notes(spark, data_dir), "line_id")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return vocabulary.word_counts(_notes(spark, data_dir))


def word_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up word counts by word, by count and by either."""
    return vocabulary.word_count_lookup(_notes(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the text, with approximate counts."""
    return vocabulary.approx_frequent_words(_notes(spark, data_dir))

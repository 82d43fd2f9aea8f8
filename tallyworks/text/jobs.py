"""End-to-end jobs that build reports from plain text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.lineage import cached
from tallyworks.sources.outputs import write_reports, union_reports
from tallyworks.sources.text_files import read_lines
from tallyworks.text import lines, vocabulary
from tallyworks.text.lines import DEFAULT_TERM, DEFAULT_TERMS


def term_line_counts(
    spark: SparkSession,
    path: str,
    terms: Sequence[str] = DEFAULT_TERMS,
    line_end: str | None = None,
) -> DataFrame:
    """Count the lines that contain each term."""
    return lines.term_line_counts(read_lines(spark, path, line_end), terms)


def text_report(
    spark: SparkSession,
    path: str,
    term: str = DEFAULT_TERM,
    line_end: str | None = None,
) -> DataFrame:
    """Return the line count, first line of the first file, count of lines with ``term`` and maximum words per line."""
    return lines.text_summary(read_lines(spark, path, line_end), "position", term)


def word_counts(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Count the occurrences of each word."""
    return vocabulary.word_counts(read_lines(spark, path, line_end))


def word_reports(
    spark: SparkSession,
    path: str,
    output_dir: str,
    terms: Sequence[str] = DEFAULT_TERMS,
    line_end: str | None = None,
) -> DataFrame:
    """Write the term and word counts under ``output_dir`` and return their union. The input is scanned once."""
    with cached(read_lines(spark, path, line_end).select("line")) as lines_df:
        reports_by_name = {
            "term_lines": lines.term_line_counts(lines_df, terms),
            "word_counts": vocabulary.word_counts(lines_df).orderBy("word"),
        }
        written_reports = write_reports(reports_by_name, output_dir)
    columns = ["name", "figure"]
    return union_reports(
        {name: report.toDF(*columns) for name, report in written_reports.items()},
        columns,
    )

"""Tests for file-based text jobs and approximate frequent word counts."""

import random
from collections import Counter

from tallyworks.sources.schemas import NOTE_LINES
from tallyworks.sources.text_files import read_numbered_lines
from tallyworks.text import jobs, queries, sql
from tallyworks.text.vocabulary import approx_frequent_words
from tests.support import (
    assert_matches_sql,
    create_table_df,
    number_lines,
    read_records,
    run_sql,
    collect_tuples,
    write_lines,
)


def test_text_jobs_on_files_match_reference_sql(spark, odd_dir, tmp_path):
    lines = [row["line"] for row in read_records(odd_dir, NOTE_LINES)]
    write_lines(tmp_path / "notes" / "a.txt", lines[:10])
    write_lines(tmp_path / "notes" / "b.txt", lines[10:])
    path = str(tmp_path / "notes")
    assert_matches_sql(
        jobs.term_line_counts(spark, path), odd_dir, sql.TERM_LINE_COUNTS
    )
    assert_matches_sql(jobs.text_report(spark, path), odd_dir, sql.TEXT_SUMMARY)
    assert_matches_sql(jobs.word_counts(spark, path), odd_dir, sql.WORD_COUNTS)
    assert_matches_sql(
        jobs.word_reports(spark, path, str(tmp_path / "out")), odd_dir, sql.WORD_REPORTS
    )
    assert_matches_sql(
        read_numbered_lines(spark, path).drop("file_name"), odd_dir, sql.NUMBERED_LINES
    )


def test_terms_are_counted_once_per_line_and_absent_terms_count_zero(spark, tmp_path):
    path = write_lines(tmp_path / "note.txt", ["a.b a.b", "axb", "A.B"])
    assert collect_tuples(jobs.term_line_counts(spark, path, ["a.b", "none"])) == [
        ("a.b", 1),
        ("none", 0),
    ]


def assert_frequent_words(estimates_df, exact_counts: Counter, min_share: float):
    estimates = dict(collect_tuples(estimates_df))
    threshold = exact_counts.total() * min_share
    assert {
        word for word, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert (
            exact_counts[word] >= threshold / 2
            and abs(estimate - exact_counts[word]) <= threshold / 2
        )


def test_frequent_word_estimates_are_within_error_bounds(spark, data_dir):
    _, exact_counts = run_sql(data_dir, sql.WORD_COUNTS)
    assert_frequent_words(
        queries.approx_frequent_words(spark, data_dir),
        Counter(dict(exact_counts)),
        0.001,
    )


def test_frequent_words_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    words = [f"rare{i}" for i in range(40_000)]
    words += [f"common{count}" for count in range(200, 900, 50) for _ in range(count)]
    random.Random(2).shuffle(words)
    lines = [" ".join(words[start : start + 50]) for start in range(0, len(words), 50)]
    notes_df = create_table_df(spark, NOTE_LINES, number_lines(lines)).repartition(5)
    assert_frequent_words(
        approx_frequent_words(notes_df, share=0.01), Counter(words), 0.01
    )

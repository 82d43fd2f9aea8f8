"""Tests for rule statistics, the isolation forest and its threshold calibration."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyworks.llm import queries, sql
from tallyworks.llm.isolation_forest import IsolationForest, average_path_length
from tallyworks.llm.quality import (
    STATISTICS,
    fit_quality_model,
    compute_rule_statistics,
    with_rule_statistics,
)
from tallyworks.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_matches_corpus_sql,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, create_df, collect_tuples


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, quality int")


def generate_corrupted_text(seed):
    """Generate synthetic prose that is deliberately corrupted with symbols."""
    return generate_prose(seed, 80).replace(" ", "### ")


def test_rule_statistics_match_hand_computed_values():
    text = "a b c d e\n \na b c d e\nÉ Z Z | x\u00a0y#"
    assert dict(zip(STATISTICS, compute_rule_statistics(text.encode()))) == {
        "n_words": 15,
        "word_chars": 18,
        "n_symbols": 2,
        "n_dup_lines": 1,
        "n_repeat_words": 10,
        "n_capitals": 2,
        "n_marks": 2,
        "n_mark_words": 1,
        "n_doubled_words": 1,
    }


def test_base_rules_at_boundary_values(spark):
    def build_text_with_repeat(filler_words):
        return f"a b c d e {generate_prose(0, filler_words)} a b c d e"

    texts = [
        None,
        "",
        generate_prose(1, 9),
        generate_prose(1, 10),
        build_text_with_repeat(40),
        build_text_with_repeat(39),
        "x " * 300_000,
    ]
    flags_df = (
        with_rule_statistics(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("base_failed")
    )
    assert [row[0] for row in flags_df.collect()] == [
        True,
        True,
        True,
        False,
        False,
        True,
        True,
    ]


def test_document_quality_matches_sql_without_shuffle(spark, sample_dir):
    report_df = queries.document_quality(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(report_df)
    assert_matches_corpus_sql(report_df, sample_dir, sql.RULE_STATISTICS)


def test_isolation_forest_scores_outliers_higher():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    forest = IsolationForest(points, trees=100, tree_rows=256, seed=0)
    inlier_score, outlier_score = forest.scores(np.array([[0.0, 0, 0], [6, -6, 6]]))
    assert inlier_score < 0.45 < 0.65 < outlier_score
    assert [average_path_length(n) for n in (1, 2, 3)] == pytest.approx([0, 1, 5 / 3])


@pytest.mark.parametrize("rows", [0, 1, 50])
def test_isolation_forest_fit_on_identical_points_returns_neutral_scores(rows):
    forest = IsolationForest(np.ones((rows, 2)), trees=5, tree_rows=16, seed=0)
    assert forest.scores(np.array([[1.0, 1], [9, 9]])) == pytest.approx([0.5, 0.5])


def test_model_classifies_holdout_documents_accurately(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, table) for table in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 1
    model = fit_quality_model(docs_df, labels_df.filter(~is_held_out))
    predictions_df = (
        model.judge(docs_df)
        .filter(~col("base_failed"))
        .join(labels_df.filter(is_held_out), "doc_id")
    )
    keep_rates = dict(
        collect_tuples(
            predictions_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.2
    assert (
        fit_quality_model(
            docs_df.repartition(5), labels_df.filter(~is_held_out)
        ).threshold
        == model.threshold
    )


def test_handles_edge_case_rows_and_labels_with_conflicting_columns(
    spark, either_scale
):
    good_rows = [(doc_id, generate_prose(doc_id, 80)) for doc_id in range(60)]
    good_edge_cases = [
        good_rows[0],
        (None, generate_prose(70, 80)),
        (71, generate_prose(71, 100_000)),
    ]
    bad_rows = [(100 + seed, generate_corrupted_text(seed)) for seed in range(5)] + [
        (200, None),
        (201, ""),
    ]
    labels = [(doc_id, 1) for doc_id in range(60)] + [
        (100, 0),
        (101, 0),
        (102, 0),
        (0, 0),
        (1, None),
        (None, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, good_rows + good_edge_cases + bad_rows)
    )
    filtered_df = fit_quality_model(docs_df, create_labels_df(spark, labels)).keep(
        docs_df
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df,
        with_conflicting_columns(
            create_documents_df(spark, good_rows + good_edge_cases)
        ),
    )


def test_applies_only_base_rules_without_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_corrupted_text(1)), (2, "short")]
    )
    assert collect_tuples(
        fit_quality_model(docs_df, create_labels_df(spark, []))
        .keep(docs_df)
        .select("doc_id")
    ) == [(1,)]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        fit_quality_model(docs_df, create_labels_df(spark, [(1, 1)]))
        .judge(docs_df)
        .collect()
        == []
    )

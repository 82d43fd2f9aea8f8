"""Tests for seed-and-extend repeat detection against a brute-force comparison of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from tallyworks import settings
from tallyworks.llm import queries, repeats, sql
from tallyworks.llm.repeats import remove_repeated_spans, find_repeated_spans
from tallyworks.llm.texts import text_hash, encode_utf8
from tallyworks.llm.winnowing import (
    WinnowingConfig,
    _sliding_argmin_offsets,
    pair_seeds,
)
from tests.llm.support import (
    assert_matches_corpus_sql,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def reference_remove_repeats(rows, min_words):
    def get_windows(text):
        words = split_words(text)
        return [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]

    first_doc_ids = {
        window: doc_id
        for doc_id, text in sorted(rows, reverse=True)
        for window in get_windows(text)
    }
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate(get_windows(text))
            if first_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(min_words)}
        yield doc_id, len(removed), " ".join(
            word for i, word in enumerate(split_words(text)) if i not in removed
        )


def test_passages_removed_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.passages_removed(spark, sample_dir), sample_dir, sql.PASSAGES_REMOVED
    )


def test_anchors_are_sparse_and_cover_every_window():
    _, _, positions = WinnowingConfig(13, 5).anchors([generate_prose(0, 5000).encode()])
    assert len(positions) < 0.22 * 5000
    assert np.diff([-1, *positions, 5000 - 4]).max() <= 9


@given(st.lists(st.integers(0, 3), min_size=6), st.integers(0, 5))
def test_sliding_argmin_returns_leftmost_minimum(values, max_offset):
    windows = [
        values[start : start + max_offset + 1]
        for start in range(len(values) - max_offset)
    ]
    assert _sliding_argmin_offsets(np.array(values), max_offset).tolist() == [
        window.index(min(window)) for window in windows
    ]


def test_merges_overlapping_and_adjacent_spans_within_each_text():
    spans = pa.array(
        [[[0, 99]], [[9, 12], [0, 8], [2, 3], [12, 14]], [[14, 20], [1, 2]]]
    )
    merged = [
        [(span["start"], span["end"]) for span in row]
        for row in repeats._merge_spans(spans[1:]).to_pylist()
    ]
    assert merged == [[(0, 8), (9, 14)], [(1, 2), (14, 20)]]


@pytest.mark.parametrize(
    "vocabulary, winnowing",
    [("ab", WinnowingConfig()), ("abcde", WinnowingConfig(5, 2))],
)
def test_small_vocabulary_with_frequent_anchors_matches_reference(
    spark, either_scale, vocabulary, winnowing
):
    rng = random.Random(2)
    rows = [
        (rng.randrange(80), " ".join(rng.choices(vocabulary, k=rng.randrange(70))))
        for _ in range(90)
    ]
    cleaned_rows = remove_repeated_spans(
        create_documents_df(spark, rows).repartition(3), winnowing
    ).collect()
    actual = [
        (row.doc_id, row.n_removed, " ".join(split_words(row.text)))
        for row in cleaned_rows
    ]
    assert_same_rows(actual, list(reference_remove_repeats(rows, winnowing.min_words)))


def test_seed_extension_alone_finds_maximal_repeats_of_at_least_min_words(
    spark, monkeypatch
):
    original_fn = repeats._shared_open_windows
    monkeypatch.setattr(
        repeats, "_shared_open_windows", lambda *args: original_fn(*args).limit(0)
    )
    below_min = generate_prose(1, 12)
    at_min = generate_prose(2, 13)
    above_min = generate_prose(3, 500)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"{above_min} x {below_min} y {at_min}"),
            (2, f"{below_min} u {at_min} v {above_min} w"),
        ],
    )
    assert collect_tuples(
        find_repeated_spans(docs_df).select("doc_id", inline("spans"))
    ) == [(2, 13, 26), (2, 27, 527)]


def test_duplicates_are_chained_instead_of_fully_paired(spark, at_scale):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_prose(0, 13)) for doc_id in range(300)]
    ).repartition(4)
    seeds_df = pair_seeds(
        docs_df.select("doc_id", text_hash(), encode_utf8("text").alias("text")),
        WinnowingConfig(),
    )
    partner_counts = [
        row["count"]
        for row in seeds_df.dropna(subset="partner")
        .groupBy("partner")
        .count()
        .collect()
    ]
    assert sum(partner_counts) == 299 and max(partner_counts) <= 2


def test_skewed_anchor_is_sorted_in_bands_without_changing_seed_pairs(spark, at_scale):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_prose(0, 20)} {generate_prose(doc_id // 2, 20)}")
            for doc_id in range(2, 200)
        ],
    )
    texts_df = docs_df.repartition(4, "doc_id").select(
        "doc_id", text_hash(), encode_utf8("text").alias("text")
    )
    banded_df = pair_seeds(texts_df, WinnowingConfig())
    spark.conf.set(settings.TASK_ROWS, "1000")
    unbanded_df = pair_seeds(texts_df, WinnowingConfig())
    band_counts = [
        spark.read.parquet(*df.inputFiles()).dropna(subset="opens").count()
        for df in (banded_df, unbanded_df)
    ]
    assert band_counts[0] > 10 and band_counts[1] == 0
    assert_same_rows(banded_df, unbanded_df)


def test_duplicate_rows_scale_linearly(spark):
    """Matching every duplicate against the seeds of every other would take over 10^8 steps."""
    docs_df = create_documents_df(
        spark, [(1, generate_prose(0, 200)), (2, generate_prose(0, 200))] * 2000
    )
    assert_same_rows(
        remove_repeated_spans(docs_df).groupBy("doc_id", "n_removed").count(),
        [(1, 0, 2000), (2, 200, 2000)],
    )


def test_handles_edge_case_rows_with_conflicting_columns(spark, either_scale):
    passage = generate_prose(0, 20)
    long_text = generate_prose(1, 60_000)
    repetitive_text = "la " * 3000
    unchanged = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, repetitive_text),
        (7, " a\tb "),
    ]
    changed = [(7, f"Kept\n{passage} too\u00a0")] * 2 + [
        (8, f"{long_text}\nend"),
        (9, repetitive_text),
    ]
    cleaned_df = remove_repeated_spans(
        with_conflicting_columns(create_documents_df(spark, unchanged + changed))
    )
    expected = (
        [(*row, 0) for row in unchanged]
        + [(7, "Kept\ntoo\u00a0", 20)] * 2
        + [(8, "end", 60_000), (9, "", 3000)]
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_removed", "spans"),
        [(*row, "my spans") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
